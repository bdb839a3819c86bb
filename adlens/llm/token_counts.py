"""Token counts of document sections, from one encoding of the whole document.

Encoding each section alone gives other tokens than the model will see, so the
document is encoded once, its tokens' places are worked out from their byte
lengths, and an interval join counts those that fall into each section.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.shared import arrow_slices
from adlens.llm.tokens import TokenEncoder

NAMES = ("doc_id", "section", "start", "end", "n_tokens", "doc_tokens")
KINDS = (pa.int64(), pa.string(), *4 * (pa.int64(),))
# Which byte of a token decides where a token that crosses a boundary belongs.
RULES = ("first", "middle", "last")


def title_and_body(text: Column) -> Column:
    """Sections of a text: its first line as ``title``, all that follows the line break as ``body``."""
    size, line = F.char_length(text), F.instr(text, "\n")
    end = F.when(line == 0, size).otherwise(line - 1)
    title = F.struct(F.lit("title").alias("section"), F.lit(0).cast("long").alias("start"), end.cast("long").alias("end"))
    body = F.struct(F.lit("body").alias("section"), F.least(end + 1, size).cast("long").alias("start"), size.cast("long").alias("end"))
    return F.array(title, body)


def sections_by_document(sections: DataFrame) -> DataFrame:
    """A table (doc_id, section, start, end) of character spans as one array ``sections`` per document."""
    return sections.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("section", F.col("start").cast("long"), F.col("end").cast("long")))).alias("sections")
    )


def _byte_offsets(text: str, raw: bytes) -> np.ndarray | None:
    """The byte offset of every character and of the end; None if all characters take one byte."""
    if len(text) == len(raw):
        return None
    return np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))


def section_tokens(docs: DataFrame, tokenizer_dir: str | None = None, rule: str = "first", vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Tokens per section of (doc_id, text, sections): rows (doc_id, section, start, end, n_tokens, doc_tokens).

    ``sections`` holds (section, start, end) in characters, end exclusive.  A
    token that crosses a boundary belongs whole to the section that holds its
    ``rule`` byte; with disjoint sections no token counts twice.  Tokens outside
    every section appear in one row per document with a NULL section, if any.
    Overlapping sections count a shared token each.  Empty and NULL texts have zero tokens;
    ends beyond the text are cut to it and NULL ones count as 0; a document with NULL ``sections`` has only the NULL row.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(path)
        for batch in arrow_slices(batches):
            out = []
            for doc, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "sections"))):
                text = text or ""
                raw = text.encode()
                widths = encoder.widths[np.frombuffer(encoder.encode(text), encoder.dtype)]
                ends = np.cumsum(widths)
                at = {"first": ends - widths, "middle": ends - widths + (widths - 1) // 2, "last": ends - 1}[rule]
                offsets, free = _byte_offsets(text, raw), np.ones(len(at), bool)
                for span in spans if spans is not None else ():
                    span = span or dict.fromkeys(("section", "start", "end"))
                    low, high = (min(max(span[k] or 0, 0), len(text)) for k in ("start", "end"))
                    a, b = map(int, np.searchsorted(at, (low, high) if offsets is None else offsets[[low, high]]))
                    free[a:b] = False
                    out.append((doc, span["section"], span["start"], span["end"], max(b - a, 0), len(at)))
                if free.any() or spans is None:
                    out.append((doc, None, None, None, int(free.sum()), len(at)))
            columns = zip(*out) if out else [()] * len(NAMES)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, KINDS)], NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text", "sections").mapInArrow(
        run, "doc_id long, section string, start long, end long, n_tokens long, doc_tokens long"
    )
