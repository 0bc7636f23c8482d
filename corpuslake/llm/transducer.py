"""A word-to-token-ID lexicon stored as a minimal acyclic finite-state transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits token IDs as soon as all words reachable through it share them. Equivalent
states, which map the same suffixes to the same IDs, are merged, so words share both prefixes and suffixes.
The transducer is serialized as flat arrays in a single file that all workers on a machine share by memory mapping.
"""

from __future__ import annotations

import mmap
from collections.abc import Mapping
from dataclasses import dataclass, fields
from itertools import groupby
from os.path import commonprefix

import numpy as np

from corpuslake.llm.ragged import Ragged, lengths_to_offsets

TokenIds = tuple[int, ...]

# End-of-word sentinel, consumed after the last byte so that any remaining output is emitted by an ordinary arc.
_END_LABEL = 256
_LABEL_BITS = 9


@dataclass(frozen=True)
class Transducer:
    """An array-backed finite-state transducer. Arcs are sorted, and the last state is the start state.

    Arc ``i`` goes from state ``arcs[i] >> 9`` to ``targets[i]`` on the label in its low bits and emits ``outputs[i]``.
    Each output is the index of a sequence in ``ids``, delimited by ``id_offsets``.
    """

    arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    id_offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, TokenIds]) -> Transducer:
        """Build the transducer bottom-up, deduplicating states with identical arcs."""
        states: dict[tuple, int] = {}
        outputs: dict[TokenIds, int] = {(): 0}

        def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
            arcs = []
            for label, group in groupby(
                words, lambda word: word[depth] if depth < len(word) else _END_LABEL
            ):
                group_words = list(group)
                output_prefix = (
                    lexicon[group_words[0]]
                    if len(group_words) == 1
                    else commonprefix([lexicon[word] for word in group_words])
                )
                target = (
                    0
                    if label == _END_LABEL
                    else build_state(group_words, depth + 1, len(output_prefix))
                )
                arcs.append(
                    (
                        label,
                        target,
                        outputs.setdefault(output_prefix[n_emitted:], len(outputs)),
                    )
                )
            return states.setdefault(tuple(arcs), len(states))

        build_state(sorted(lexicon), 0, 0)
        if len(states) >> (31 - _LABEL_BITS):
            raise ValueError(f"{len(states)} states are too many; take fewer words")
        rows = sorted(
            (state << _LABEL_BITS | label, *rest)
            for arcs, state in states.items()
            for label, *rest in arcs
        )
        ids = np.array([token for output in outputs for token in output], np.int32)
        return cls(
            *np.array(rows, np.int32).reshape(-1, 3).T.copy(),
            lengths_to_offsets(list(map(len, outputs))),
            ids,
        )

    @property
    def states(self) -> int:
        """The number of states."""
        return int(self.arcs[-1] >> _LABEL_BITS) + 1 if len(self.arcs) else 0

    def to_bytes(self) -> bytes:
        """Serialize the array lengths followed by the arrays, all as little-endian 32-bit integers."""
        arrays = [getattr(self, field.name) for field in fields(self)]
        return np.concatenate([list(map(len, arrays)), *arrays]).astype("<i4").tobytes()

    @classmethod
    def memory_mapped(cls, path: str) -> Transducer:
        """Memory-map a local file in the :meth:`to_bytes` format without copying it."""
        with open(path, "rb") as file:
            content = np.frombuffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<i4"
            )
        lengths, arrays = np.split(content, [len(fields(cls))])
        return cls(*np.split(arrays, np.cumsum(lengths)[:-1]))

    def look_up(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each word's token IDs and whether it is in the lexicon. The IDs of unknown words are undefined.

        The traversal is vectorized across all words, advancing one byte per step.
        """
        labels = np.insert(words.values.astype(np.int32), words.offsets[1:], _END_LABEL)
        offsets = words.offsets + np.arange(len(words) + 1)
        output_indices = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1] if self.states else offsets[:0]
        states = np.full(len(positions), self.states - 1, np.int32)
        while len(positions):
            arc_keys = states << _LABEL_BITS | labels[positions]
            arc_indices = np.searchsorted(self.arcs[:-1], arc_keys)
            found = self.arcs[arc_indices] == arc_keys
            output_indices[positions[found]] = self.outputs[arc_indices[found]]
            found &= arc_keys & _END_LABEL == 0
            positions = positions[found] + 1
            states = self.targets[arc_indices[found]]
        word_outputs = Ragged(output_indices, offsets).keep(output_indices > 0)
        ids = Ragged(self.ids, self.id_offsets).take(word_outputs.values)
        return (
            Ragged(ids.values, ids.offsets[word_outputs.offsets]),
            output_indices[offsets[1:] - 1] >= 0,
        )
