"""Count tokens per section from a single encoding of the full document.

Tokens can span boundaries, so encoding fields or sections separately gives different tokens from
those a model sees. Instead, each text is encoded once and its token character spans are joined to
the section intervals. Sections are stored in the same row as the text, so the join is a merge of
two sorted lists and needs no shuffle. ``ATTRIBUTION_RULES`` defines how tokens that cross a
boundary are assigned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.llm.arrays import (
    as_lists,
    to_struct_array,
    lengths_to_offsets,
    byte_to_char_offsets,
    flatten_bytes,
    offsets_to_row_indices,
)
from tillweek.llm.tasks import Columns, with_computed_columns
from tillweek.llm.tokenizing import TokenizerFile, encoder_for

# Each rule picks an anchor character, and the token is assigned to the section containing it. For
# a token spanning two sections, "middle" picks the larger overlap, or the earlier section on a tie.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: np.maximum((starts + ends - 1) // 2, starts),
    "last": lambda starts, ends: np.maximum(ends - 1, starts),
}

_COUNTS_SCHEMA = (
    "n_tokens long, sections array<struct<"
    "name string, start long, end long, n_tokens long, n_crossing long>>"
)


def count_section_tokens(
    df: DataFrame,
    tokenizer: TokenizerFile,
    sections_col: str | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Add the total token count of ``text`` as ``n_tokens`` and per-section counts as ``sections``.

    ``sections_col`` names an array of structs with ``name``, ``start`` and ``end`` (zero-based code
    point offsets, end exclusive). Sections may have gaps, overlap or nest. By default, each line is
    a section, including its line break, and the section counts sum to ``n_tokens``.

    Each section gets ``n_tokens``, attributed by ``rule``, and ``n_crossing``: the number of tokens
    crossing its start plus the number crossing its end, regardless of attribution.

    Null text is treated as empty, and a null array as no sections. Sections are clipped to the
    text, and a null start or end defaults to that of the text. All rows are preserved, including
    duplicates, and existing ``n_tokens`` and ``sections`` columns are replaced. Texts are never
    truncated, and empty input returns no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {sorted(ATTRIBUTION_RULES)}, not {rule!r}"
        )

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        token_starts, token_ends, token_offsets = encoder_for(
            tokenizer.content.value
        ).spans(batch["text"])
        data, byte_offsets = flatten_bytes(batch["text"])
        text_offsets = byte_to_char_offsets(data, byte_offsets)
        if sections_col:
            names, section_starts, section_ends, offsets = _explicit_sections(
                batch["sections"], text_offsets
            )
        else:
            names, section_starts, section_ends, offsets = _line_sections(
                data, byte_offsets
            )
        anchors = np.sort(
            ATTRIBUTION_RULES[rule](token_starts, token_ends), kind="stable"
        )
        token_starts, token_ends = np.sort(token_starts, kind="stable"), np.sort(
            token_ends, kind="stable"
        )

        def count_crossing(boundaries: np.ndarray) -> np.ndarray:
            return np.searchsorted(token_starts, boundaries) - np.searchsorted(
                token_ends, boundaries, "right"
            )

        text_starts = text_offsets[offsets_to_row_indices(offsets)]
        section_counts = to_struct_array(
            name=names,
            start=section_starts - text_starts,
            end=section_ends - text_starts,
            n_tokens=np.searchsorted(anchors, section_ends)
            - np.searchsorted(anchors, section_starts),
            n_crossing=count_crossing(section_starts) + count_crossing(section_ends),
        )
        return np.diff(token_offsets), as_lists(section_counts, offsets)

    inputs = {"text": F.col("text")} | (
        {"sections": F.array_compact(sections_col)} if sections_col else {}
    )
    return with_computed_columns(df, count_tokens, _COUNTS_SCHEMA, **inputs)


def count_field_tokens(
    df: DataFrame,
    tokenizer: TokenizerFile,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Concatenate the ``fields`` columns into ``text`` and count tokens with one section per field.

    Each separator is part of the preceding field. Null fields are treated as empty.
    """
    parts, spans, start = [], [], F.lit(0)
    for position, field in enumerate(fields, 1):
        suffix = separator if position < len(fields) else ""
        parts.append(
            F.concat(F.coalesce(F.col(field).cast("string"), F.lit("")), F.lit(suffix))
        )
        end = start + F.length(parts[-1])
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    concatenated_df = df.withColumns(
        {"text": F.concat(*parts), "sections": F.array(*spans)}
    )
    return count_section_tokens(concatenated_df, tokenizer, "sections", rule)


def _line_sections(data: np.ndarray, byte_offsets: np.ndarray) -> tuple:
    """Return line names, character starts and ends in the concatenated texts, and row offsets."""
    boundaries = np.union1d(np.flatnonzero(data == ord("\n")) + 1, byte_offsets)
    offsets = np.searchsorted(boundaries, byte_offsets)
    line_numbers = pa.array(
        np.arange(offsets[-1]) - offsets[offsets_to_row_indices(offsets)] + 1
    ).cast(pa.string())
    boundaries = byte_to_char_offsets(data, boundaries)
    return (
        pc.binary_join_element_wise("line", line_numbers, " "),
        boundaries[:-1],
        boundaries[1:],
        offsets,
    )


def _explicit_sections(section_lists: pa.Array, text_offsets: np.ndarray) -> tuple:
    """Return caller-provided sections in the same format as ``_line_sections``."""
    offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(section_lists), 0).to_numpy()
    )
    sections = section_lists.flatten()
    row_indices = offsets_to_row_indices(offsets)
    text_starts = text_offsets[row_indices]
    text_lengths = np.diff(text_offsets)[row_indices]

    def get_boundaries(name: str, default: int) -> np.ndarray:
        return pc.fill_null(sections.field(name).cast(pa.int64()), default).to_numpy()

    starts = np.clip(get_boundaries("start", 0), 0, text_lengths)
    ends = np.clip(get_boundaries("end", int(text_offsets[-1])), starts, text_lengths)
    return sections.field("name"), starts + text_starts, ends + text_starts, offsets
