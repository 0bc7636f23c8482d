"""CLI entry point: ``python -m corpuslake list`` and ``python -m corpuslake run JOB DATA_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from corpuslake.command_line import run_command
from corpuslake.plans.catalog import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """List or run the analytics jobs."""
    run_command("corpuslake", JOBS, argv)


if __name__ == "__main__":
    main()
