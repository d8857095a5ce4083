"""Count the terms of many texts.

Terms are runs of letters, where every character beyond ASCII counts as a letter; only A-Z
are lower-cased. Each task adds up its own documents before anything is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: By byte: what it counts as in a term; everything that isn't a letter separates terms.
LETTERS = bytes(i if i > 127 else i | 32 if chr(i).isalpha() else 32 for i in range(256))
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 500_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def term_counts(documents: DataFrame, by: list[str]) -> DataFrame:
    """For each group of documents and term: ``occurrences``, and ``documents`` that hold it.

    ``by`` names string columns without nulls that form the groups; it may be empty. Null texts have
    no terms, and repeated rows count as often as they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def handed() -> Iterator[pa.RecordBatch]:
            for group, (often, documents) in held.items():
                columns = {c: pa.array([g]).take(pa.array([0] * len(often), pa.int32())) for c, g in zip(by, group)}
                columns |= {"term": pa.array(often, pa.binary()), "occurrences": pa.array(often.values(), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | {"documents": pa.array(map(documents.get, often), pa.int64())})
            held.clear()

        for batch in batches:
            *groups, texts = (column.to_pylist() for column in batch.columns)
            for group, text in zip(zip(*groups) if by else [()] * len(texts), texts):
                found = terms(text)
                often, documents = held.setdefault(group, (Counter(), Counter()))
                often.update(found)
                documents.update(set(found))
            if sum(len(often) for often, _ in held.values()) > HELD_COUNTS:
                yield from handed()
        yield from handed()

    kind = "".join(f"{c} string, " for c in by) + "term binary, occurrences long, documents long"
    counted = documents.select(*by, "text").mapInArrow(count, kind).withColumn("term", F.col("term").cast("string"))
    return counted.groupBy(*by, "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
