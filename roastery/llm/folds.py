"""The split of documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """True for one of ``parts`` equal parts of all documents by a checksum of their id; models never learn from it."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts)) == part, F.lit(False))
