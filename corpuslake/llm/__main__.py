"""CLI entry point: ``python -m corpuslake.llm list`` and ``python -m corpuslake.llm run JOB DATA_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from corpuslake.command_line import run_command
from corpuslake.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """List or run the training-data jobs."""
    run_command("corpuslake.llm", JOBS, argv)


if __name__ == "__main__":
    main()
