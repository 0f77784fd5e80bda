"""Exact token counts without materialising tokens, using a compiled transducer vectorised over text chunks.

A chunk's entry state depends on all preceding text. Each chunk is therefore first converted to a map from its
candidate entry states to the resulting exit state and number of tokens emitted. These maps compose
associatively, so a parallel prefix scan over them gives the cumulative count at every chunk (Ladner and
Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rostermark.functions.columns import ColumnOrName
from rostermark.llm.arrays import lengths_to_offsets
from rostermark.llm.runtime import make_batch_udf
from rostermark.llm.transducer import START_STATE, CountingTransducer

CHUNK_CHARS = 128

_CHUNKS_AT_ONCE = 16_384
_LOOK_BACK = 16
# To bound memory use, a worker rebuilds its cached transducer once it exceeds either limit.
_MAX_STATES, _MAX_TRANSITIONS = 300_000, 1_300_000


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(definition)


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run each row of ``chunks`` from its entry state and return the exit states and token counts."""
    token_counts = np.zeros(len(states), np.int64)
    for code_points in np.ascontiguousarray(chunks.T):
        states, step_counts = transducer.advance(states, code_points)
        token_counts += step_counts
    return states, token_counts


def compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, ...]:
    """Compute the state maps of consecutive chunks, one row per chunk, starting from ``initial_state``.

    Returns the entry states (-1 in unused columns) and the exit state and token count for each. Each map is
    seeded with a state predicted from the end of the previous chunk, then extended until it covers every exit
    state of the previous map. States converge quickly, so few maps need a second column.
    """
    predicted_states, _ = _run_transducer(
        transducer, np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_LOOK_BACK:]
    )
    rows = np.arange(len(chunks))
    states = np.concatenate([[initial_state], predicted_states])
    maps = np.empty((3, len(chunks), 0), np.int64)
    while len(rows):
        columns = (maps[0, rows] >= 0).sum(axis=1)
        if columns.max() == maps.shape[2]:
            maps = np.pad(maps, [(0, 0), (0, 0), (0, 1)], constant_values=-1)
        maps[:, rows, columns] = states, *_run_transducer(
            transducer, states, chunks[rows]
        )
        entries, exits, _ = maps
        uncovered = (exits[:-1] >= 0) & (
            exits[:-1, :, None] != entries[1:, None, :]
        ).all(axis=2)
        prev_rows = np.flatnonzero(uncovered.any(axis=1))
        rows = prev_rows + 1
        states = exits[prev_rows, uncovered[prev_rows].argmax(axis=1)]
    return tuple(maps)


def prefix_scan(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Compose the maps in doubling strides and return the cumulative token count per chunk and the final state."""
    next_columns = np.tile(np.arange(entries.shape[1]), (len(entries), 1))
    next_columns[:-1] = (exits[:-1, :, None] == entries[1:, None, :]).argmax(axis=2)
    counts, stride = counts.copy(), 1
    while stride < len(entries):
        entry_columns = next_columns[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_columns, axis=1
        )
        next_columns[stride:] = np.take_along_axis(
            next_columns[stride:], entry_columns, axis=1
        )
        stride *= 2
    return counts[:, 0], int(exits[-1, next_columns[-1, 0]])


def count_batch_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Return the number of tokens in each text."""
    inputs = [transducer.input_for(text) for text in texts]
    chunk_counts = [-(-len(text) // chunk_chars) for text in inputs]
    stream = "".join(
        text.ljust(count * chunk_chars) for text, count in zip(inputs, chunk_counts)
    )
    totals = [np.zeros(1, np.int64)]
    state = START_STATE
    segment_chars = _CHUNKS_AT_ONCE * chunk_chars
    for start in range(0, len(stream), segment_chars):
        code_points = np.frombuffer(
            stream[start : start + segment_chars].encode("utf-32-le", "surrogatepass"),
            "<u4",
        )
        segment_totals, state = prefix_scan(
            *compute_state_maps(transducer, code_points.reshape(-1, chunk_chars), state)
        )
        totals.append(totals[-1][-1] + segment_totals)
    return np.diff(np.concatenate(totals)[lengths_to_offsets(chunk_counts)])


def token_count(
    text: ColumnOrName, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS
) -> Column:
    """Count the tokens in the full text, matching the tokenizers library without adding special tokens.

    A special token that appears in the text counts as one token. Null, empty and blank texts count as 0. Rows
    are counted independently with no shuffle, so duplicate rows and other columns do not affect the result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Fail fast on the driver if the tokenizer can't be compiled.
    _get_transducer(definition)

    def count_tokens(texts: pa.Array) -> pa.Array:
        num_states, num_transitions = _get_transducer(definition).size
        if num_states > _MAX_STATES or num_transitions > _MAX_TRANSITIONS:
            _get_transducer.cache_clear()
        decoded = [
            raw.decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        return pa.array(
            count_batch_tokens(_get_transducer(definition), decoded, chunk_chars)
        )

    return make_batch_udf(count_tokens, "long")(text)
