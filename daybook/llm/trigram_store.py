"""Persistent trigram index over a Parquet corpus, built with DataFrame functions only.

New credential formats are added regularly, and each one requires a scan of all existing data. Each
file is indexed once. A new rule reads the postings for its own trigrams, then only the files that
contain a candidate, and is evaluated only on those candidates.

Each posting is a bitmap over 64 consecutive rows of a file, so documents do not need IDs.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import trigrams
from daybook.llm.columns import join_lookup
from daybook.llm.waves import CheckpointManifest
from daybook.schema import LONG, STRING, build_schema
from daybook.session import materialize, small_frame
from daybook.sources.files import escape_glob

# Index files are sorted by trigram, so a search can skip row groups that cannot match.
ROW_GROUP_BYTES = 1 << 20
# Parquet pushdown checks IN lists up to this size value by value, and longer ones only by min/max.
VALUES_PER_FILTER = 10

_TRIGRAM = r"(?=([\x00-\x7f]{3}))"


class TrigramStore:
    """Trigram index, stored at `path`, over the `text` column of the Parquet table at `corpus`.

    Files are identified by path, size and modification time. New or replaced files are indexed on
    the next search, and postings for deleted files are ignored.
    """

    def __init__(self, spark: SparkSession, corpus: str, path: str, text: str = "text"):
        self.spark = spark
        self.corpus = corpus
        self.text = text
        self._ledger = CheckpointManifest(spark, path)

    def documents(self) -> DataFrame:
        return self.spark.read.parquet(self.corpus)

    def update(self) -> DataFrame:
        """Index new files and return the `file` ID and `path` of every file in the corpus."""
        path = F.col("_metadata.file_path").alias("path")
        files = materialize(self.documents().select(_file(), path).distinct())
        new_files = files
        n_updates = len(self._finished("files"))
        if n_updates:
            new_files = files.join(
                self._ledger.read(*self._finished("files")), "file", "left_anti"
            )
        if paths := _collect_file_paths(new_files):
            # Commit the file list last, so an interrupted update just rewrites its postings.
            postings = self._postings(paths)
            options = {"parquet.block.size": ROW_GROUP_BYTES}
            self._ledger.store(f"postings{n_updates}", postings, options=options)
            self._ledger.store(f"files{n_updates}", new_files)
        return files

    def search(
        self, queries: Sequence[trigrams.Query], output_col: str, everything: bool
    ) -> DataFrame:
        """Return documents that match any query, with one flag per query in `output_col`.

        If `everything` is true, non-matching documents are included too.
        """
        files = self.update()
        query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
        predicates = (
            F.col("trigram").isin(*batch)
            for batch in batched(query_trigrams, VALUES_PER_FILTER)
        )
        postings = self._stored_postings().filter(reduce(or_, predicates, F.lit(False)))
        blocks = materialize(trigrams.search_index(postings, queries))

        candidate_files = files.join(blocks.select("block.file"), "file", "left_semi")
        docs = (
            self.documents()
            if everything
            else self._read(_collect_file_paths(candidate_files))
        )
        join_type = "left" if everything else "inner"
        position_col = f"{output_col}_place"
        with_position = docs.withColumn(
            position_col, F.struct(_block_key(), _row_bitmask().alias("bit"))
        )
        joined = join_lookup(
            with_position,
            F.col(position_col)["block"],
            blocks.toDF("key", output_col),
            join_type,
        )
        flags = F.transform(
            output_col,
            lambda bitmap: bitmap.bitwiseAND(F.col(position_col)["bit"]) != 0,
        )
        flagged = joined.withColumn(output_col, flags).drop(position_col)
        return (
            flagged
            if everything
            else flagged.filter(F.array_contains(output_col, True))
        )

    def _finished(self, prefix: str) -> list[str]:
        n_updates = sum(name.startswith("files") for name in self._ledger.names())
        return [f"{prefix}{update_id}" for update_id in range(n_updates)]

    def _stored_postings(self) -> DataFrame:
        if names := self._finished("postings"):
            return self._ledger.read(*names)
        schema = build_schema(
            trigram=STRING, block=build_schema(file=LONG, number=LONG), bitmap=LONG
        )
        return small_frame(self.spark, [], schema)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        corpus_df = self.documents()
        if not paths or len(paths) == len(corpus_df.inputFiles()):
            return corpus_df.filter(F.lit(bool(paths)))
        return (
            self.spark.read.schema(corpus_df.schema)
            .option("basePath", self.corpus)
            .parquet(*paths)
        )

    def _postings(self, paths: Sequence[str]) -> DataFrame:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(F.lower(self.text), F.lit(_TRIGRAM), 1)
        )
        return (
            self._read(paths)
            .select(
                _file(),
                _block_number(),
                _row_bitmask().alias("bit"),
                doc_trigrams.alias("trigrams"),
            )
            .select(
                "file", "number", "bit", F.explode_outer("trigrams").alias("trigram")
            )
            .groupBy("trigram", "file", "number")
            .agg(F.bit_or("bit").alias("bitmap"))
            .sortWithinPartitions("trigram")
            .select("trigram", F.struct("file", "number").alias("block"), "bitmap")
        )


def _file() -> Column:
    fields = ("file_path", "file_size", "file_modification_time")
    return F.xxhash64(*(f"_metadata.{field}" for field in fields)).alias("file")


def _block_number() -> Column:
    return trigrams.posting_block(F.col("_metadata.row_index")).alias("number")


def _block_key() -> Column:
    return F.struct(_file(), _block_number()).alias("block")


def _row_bitmask() -> Column:
    return trigrams.posting_bitmask(F.col("_metadata.row_index"))


def _collect_file_paths(files: DataFrame) -> list[str]:
    """Collect glob-escaped file paths. Safe because the driver already holds the full listing."""
    return [escape_glob(unquote(path)) for (path,) in files.select("path").collect()]
