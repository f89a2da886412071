"""A persistent, searchable table of embedded chunks with incremental document updates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptmill.functions.columns import require_columns, union_by_name
from promptmill.models.embedders import Embedder
from promptmill.operators.corpus.chunking import ChunkingConfig, chunk_documents
from promptmill.operators.corpus.documents import load_documents
from promptmill.operators.hot_keys import first_per_key
from promptmill.operators.retrieval.embedding import (
    Vectors,
    embed_texts,
    require_embedder,
)
from promptmill.sources.storage import checkpoint_and_count, new_checkpoint_path
from promptmill.sources.stored import JobOutput, StoredTable


class _IndexUpdates(NamedTuple):
    """Incremental update state for one build of an index. A rebuild starts with empty state.

    Attributes:
        edited: The chunks of the documents that changed since the build or the last compaction.
        compacted: All chunks as of the last compaction.
        revisions: The revisions applied as of the last compaction.
        schema: The schema of the build's chunks.
    """

    edited: StoredTable
    compacted: StoredTable
    revisions: StoredTable
    schema: StructType


class ChunkIndex:
    """A chunk index stored at ``path``, over documents keyed by ``id_cols``.

    Each row holds its document's columns, the document ``revision`` (null for the
    original), ``chunk_no``, ``page_content``, ``embedding``, ``norm`` and the ``embedder`` name.
    Edited documents are stored separately from the originals, which a refresh neither reads nor rewrites.
    If built with a ``source``, such as the input table's path, the index raises when opened with a different one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_cols: Sequence[str],
        embedder: Embedder,
        chunking: ChunkingConfig = ChunkingConfig(),
        source: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._source = source
        self._id_cols = list(id_cols)
        self._embedder = embedder
        self._chunking = chunking
        self._originals = StoredTable(spark, f"{path}/originals")
        self._opened: _IndexUpdates | None = None

    def exists(self) -> bool:
        return self._originals.exists()

    def build(self, docs: DataFrame) -> None:
        """Overwrite the index from ``docs``, which must have the id columns and ``page_content``. Does not shuffle."""
        require_columns(docs, self._id_cols)
        chunks = chunk_documents(
            docs.withColumn("revision", F.lit(None).cast("int")), self._chunking
        )
        self._originals.replace(
            self._embed(chunks).withMetadata(
                "page_content", {"source": self._source or ""}
            )
        )
        self._opened = self._updates_of_build()

    def refresh(self, edits: DataFrame) -> int:
        """Apply document upserts and deletes, and return the number applied.

        Each edit is a full document with ``revision`` and ``deleted`` columns. Only a document's
        highest revision takes effect, so late, duplicate and out-of-order edits are safe.
        Only changed documents are embedded and written. A document left with no chunks gets a
        tombstone row with its revision, which prevents an older edit from restoring it.
        """
        require_columns(edits, [*self._id_cols, "revision", "deleted"])
        edited_table = self._open().edited
        pending_edits = first_per_key(edits, self._id_cols, [F.desc("revision")])
        if edited_table.exists():
            applied_revisions = self._applied_revisions().withColumnRenamed(
                "revision", "_applied"
            )
            is_newer = F.col("_applied").isNull() | (
                F.col("revision") > F.col("_applied")
            )
            pending_edits = pending_edits.join(
                applied_revisions, self._id_cols, "left"
            ).filter(is_newer)
        pending_edits, n_pending = checkpoint_and_count(pending_edits)
        if n_pending:
            docs = pending_edits.withColumn(
                "page_content", F.when(~F.col("deleted"), F.col("page_content"))
            )
            edited_table.add(
                self._embed(chunk_documents(docs, self._chunking, keep_empty=True)).to(
                    self._open().schema
                )
            )
        return n_pending

    def compact(self) -> None:
        """Merge the edits into the compacted table so that reads need no join. Safe to interrupt at any step."""
        updates = self._open()
        if updates.edited.exists():
            updates.compacted.replace(self.vectors().frame)
            updates.revisions.replace(self._applied_revisions())
            updates.edited.replace(updates.edited.read().limit(0))

    def vectors(self) -> Vectors:
        """Return the current chunks as searchable vectors."""
        updates = self._open()
        chunks = (
            updates.compacted if updates.compacted.exists() else self._originals
        ).read()
        if updates.edited.exists():
            unchanged_chunks = chunks.join(
                updates.edited.all_versions(), self._id_cols, "left_anti"
            )
            chunks = (
                updates.edited.read()
                .filter(F.col("chunk_no").isNotNull())
                .unionByName(unchanged_chunks)
            )
        return Vectors(
            chunks,
            [*self._id_cols, "chunk_no"],
            self._embedder.dimension,
            self._embedder.name,
        )

    def _embed(self, chunks: DataFrame) -> DataFrame:
        return embed_texts(chunks, "page_content", self._embedder).withColumn(
            "embedder", F.lit(self._embedder.name)
        )

    def _applied_revisions(self) -> DataFrame:
        tables = [
            table
            for table in (self._open().edited, self._open().revisions)
            if table.exists()
        ]
        all_revisions = union_by_name(
            table.all_versions().select(*self._id_cols, "revision") for table in tables
        )
        return all_revisions.groupBy(self._id_cols).agg(
            F.max("revision").alias("revision")
        )

    def _updates_of_build(self) -> _IndexUpdates:
        output = JobOutput(
            self._spark, f"{self._path}/updates_to_build_{self._originals.version()}"
        )
        tables = (
            output.table("edited", key=self._id_cols),
            output.table("compacted"),
            output.table("revisions"),
        )
        return _IndexUpdates(*tables, self._originals.read().schema)

    def _open(self) -> _IndexUpdates:
        if self._opened is None:
            originals = self._originals.read()
            stored_source = originals.schema["page_content"].metadata.get("source")
            if self._source and stored_source and stored_source != self._source:
                raise ValueError(
                    f"The index at {self._path} was built from {stored_source}, not from {self._source}"
                )
            # An index has a single embedder, so checking one row is enough.
            for name, dimension in originals.select(
                "embedder", F.size("embedding")
            ).take(1):
                stored_vectors = Vectors(originals, self._id_cols, dimension, name)
                require_embedder(
                    stored_vectors, self._embedder.name, self._embedder.dimension
                )
            self._opened = self._updates_of_build()
        return self._opened


def build_index(
    docs: DataFrame,
    id_cols: Sequence[str],
    embedder: Embedder,
    path: str | None = None,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> Vectors:
    """Chunk, embed and write documents, and return the stored index. Rerunning overwrites it."""
    index = ChunkIndex(
        docs.sparkSession,
        path or new_checkpoint_path(docs.sparkSession),
        id_cols,
        embedder,
        chunking,
    )
    index.build(docs)
    return index.vectors()


class IndexSource(NamedTuple):
    """A table to index, with one row per id."""

    name: str
    frame: DataFrame
    id_col: str
    content_col: str


def index_tables(
    sources: Sequence[IndexSource],
    embedder: Embedder,
    path: str | None = None,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> Vectors:
    """Build one index over several tables. ``source_name`` is part of the key because their ids may collide."""
    names = [source.name for source in sources]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"Need one or more sources with distinct names, got {names}")
    source_dfs = [
        load_documents(df, id_col, content_col).select(
            F.lit(name).alias("source_name"), "doc_id", "page_content"
        )
        for name, df, id_col, content_col in sources
    ]
    docs = union_by_name(source_dfs)
    return build_index(docs, ["source_name", "doc_id"], embedder, path, chunking)
