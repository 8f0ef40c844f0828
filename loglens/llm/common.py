"""What the corpus operators share: input columns, words and row order.

Every operator takes any DataFrame with an id column and a text column and reads
only those two (and the ones its docstring names), so other columns, whatever
they are called, never get in the way. A missing text counts as an empty one. A
missing id counts as the largest id, so such rows come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAST_ID = 2**63 - 1

#: ASCII white space, and every maximal run of anything else is a word.
SPACES = " \t\n\x0b\x0c\r"
SPACED_WORD = r"[^\x20\x09-\x0D]+"

#: Maps bytes of UTF-8 text so that ``split()`` yields lower-cased words of ASCII
#: letters, digits and all characters beyond ASCII; anything else separates.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (string, never null) of ``docs``."""
    return docs.select(
        docs[id_column].cast("long").alias("doc_id"),
        F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"),
    )


def order_id(column: str = "doc_id") -> Column:
    """The id to order by: rows without one come last."""
    return F.coalesce(F.col(column), F.lit(LAST_ID))


def words(text: str) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
