"""Shared column expressions and readers for document text."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Everything in ASCII that is neither a digit nor a letter separates words; every character
#: beyond ASCII belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def cased_words(text: Column) -> Column:
    """The words of a text in order, as written; a NULL text has none.

    ``ascii_lower`` is dear on whole texts, so callers apply it to the few words they compare.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def rough_words(text: Column) -> Column:
    """Lower-cased pieces between blanks, commas and full stops, at a fraction of the cost.

    Good enough to rank words by how many documents hold them.
    """
    for mark in ("\n", ",", "."):
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.split(F.lower(text), " ")


def python_words(text: str | None) -> list[str]:
    """The same words in ASCII lower case, for short texts held by the program itself."""
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase,
                                                   string.ascii_lowercase))
    return [w for w in re.split(SEPARATORS, lowered) if w]


def per_text(docs: DataFrame, start: Callable[[], Callable[[str], tuple]], fields: str) -> DataFrame:
    """doc_id and the ``fields`` that a Python function makes of each text, in Arrow batches.

    ``start`` runs once per task and returns the function. A NULL text is passed as "".
    """
    given = docs.select("doc_id", "text")
    made = T.StructType.fromDDL(fields)
    schema = T.StructType([given.schema["doc_id"], *made.fields])
    kinds = [to_arrow_type(f.dataType) for f in made.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            rows = [function(t.as_py() or "") for t in batch.column(1)]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=schema.names)

    return given.mapInArrow(run, schema)
