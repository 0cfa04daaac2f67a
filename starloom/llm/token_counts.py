"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch appends signed deltas (+1 for inserts, -1 for retractions) to a journal, in one atomic
commit that also records the batch number. Pending batches are then rolled up into the totals. Both
steps are idempotent, and if a job fails between them, the next call completes the rollup.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bpe import Tokenizer, count_tokens
from starloom.llm.corpus import document_id
from starloom.operators.skew import join_small
from starloom.operators.snapshots import union_all
from starloom.scratch import Scratch
from starloom.sources.table import Table, retry_on_conflict
from starloom.sources.warehouse import Warehouse

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_COUNT_COLUMNS = ("doc_id", *GROUP_COLUMNS, "n_tokens")
_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_JOURNAL_SCHEMA = (
    f"doc_id bigint, {_GROUP_SCHEMA}, n_tokens bigint, change bigint, batch bigint"
)
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_documents bigint, n_tokens bigint"


def count_document_tokens(
    documents: DataFrame, tokenizers: Sequence[Tokenizer]
) -> DataFrame:
    """Count tokens for each input row and tokenizer.

    The output columns are ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. A null
    or empty text has zero tokens but still counts as a document.
    """
    counts = [
        F.struct(
            F.lit(tokenizer.version).alias("tokenizer"),
            count_tokens(tokenizer).alias("n_tokens"),
        )
        for tokenizer in tokenizers
    ]
    return documents.select(document_id(), "source", "lang", F.inline(F.array(*counts)))


class TokenLedger:
    """The persisted journal and token totals of one corpus.

    Batches are numbered consecutively from 0, as in ``foreachBatch``. Replaying a committed batch
    is a no-op even if its contents have changed, and a batch that would leave a gap is rejected.

    Ids, sources, languages and versions use null-safe equality, and a null count is treated as 0.
    Rows with the same id in a batch are all counted, and are later updated or deleted together.

    Once the journal exceeds ``most_batches`` batches, they are compacted into the latest one. Totals
    are unaffected, and an update reads about one row per stored count instead of the full history.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "token", most_batches: int = 64
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._most_batches = most_batches

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        return _committed_batch_count(self._journal())

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Retract the ``doc_id``s in ``deleted`` for all tokenizers, then upsert ``counts``.

        ``counts`` has the columns returned by ``count_document_tokens``. New documents are inserted
        and existing ones are updated, moving to another group if their source or language changed.
        Unknown ids in ``deleted`` are ignored.
        """

        def build_changes(journal: DataFrame, scratch: Scratch) -> DataFrame:
            parts = [journal.limit(0)]
            if deleted is not None:
                deleted_ids = deleted.select(document_id())
                parts.append(
                    _negate_changes(
                        _null_safe_filter_join(journal, deleted_ids, "left_semi")
                    )
                )
                journal = _null_safe_filter_join(journal, deleted_ids, "left_anti")
            if counts is not None:
                upserts = scratch.keep(_to_signed_changes(counts))
                superseded = _null_safe_filter_join(
                    journal, upserts.select("doc_id", "tokenizer"), "left_semi"
                )
                parts += [_negate_changes(superseded), upserts]
            return union_all(parts)

        self._apply(batch_id, build_changes)

    def commit_snapshot(self, batch_id: int, counts: DataFrame) -> None:
        """Commit ``counts`` as a full corpus snapshot, writing only the differences to the journal."""
        self._apply(
            batch_id,
            lambda journal, _: _to_signed_changes(counts).unionByName(
                _negate_changes(journal)
            ),
        )

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group."""
        return retry_on_conflict(self._roll_up).read()

    def deltas(self) -> DataFrame:
        """Return the journal: each token count with its signed row ``change`` and ``batch``."""
        return self._journal().read()

    def _apply(
        self, batch_id: int, build_changes: Callable[[DataFrame, Scratch], DataFrame]
    ) -> None:
        def append_batch() -> Table:
            journal = self._journal()
            if batch_id < _committed_batch_count(journal):
                return journal
            if batch_id > _committed_batch_count(journal):
                raise ValueError(
                    f"batch {_committed_batch_count(journal)} has to come before batch {batch_id}"
                )
            with Scratch(journal.spark) as scratch:
                changes = build_changes(journal.read().drop("batch"), scratch)
                return journal.append(
                    _compute_net_changes(changes, batch_id), batches=batch_id + 1
                )

        retry_on_conflict(append_batch)
        num_rolled_up = _committed_batch_count(retry_on_conflict(self._roll_up))
        retry_on_conflict(lambda: self._shorten_journal(num_rolled_up))

    def _shorten_journal(self, num_rolled_up: int) -> Table:
        """Compact only batches already in the totals, since compaction discards their batch ids."""
        journal = self._journal()
        compactable = [
            batch_id
            for batch_id in journal.partitions()
            if int(batch_id) < num_rolled_up
        ]
        if len(compactable) <= self._most_batches:
            return journal
        return journal.replace_partitions(
            _compute_net_changes(journal.read(compactable), num_rolled_up - 1),
            compactable,
        )

    def _roll_up(self) -> Table:
        totals = self._warehouse.table(f"{self._name}_totals", _TOTALS_SCHEMA)
        journal = self._journal()
        pending = range(_committed_batch_count(totals), _committed_batch_count(journal))
        if not pending:
            return totals
        deltas = journal.read(pending).select(
            *GROUP_COLUMNS, "change", F.col("change") * F.col("n_tokens")
        )
        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
        updated = totals.read().union(deltas).groupBy(*GROUP_COLUMNS).agg(*sums)
        return totals.overwrite(
            updated.filter(F.col("n_documents") != 0), batches=pending.stop
        )

    def _journal(self) -> Table:
        return self._warehouse.table(f"{self._name}_journal", _JOURNAL_SCHEMA, "batch")


def _committed_batch_count(table: Table) -> int:
    return table.properties.get("batches", 0)


def _to_signed_changes(counts: DataFrame) -> DataFrame:
    return counts.select(
        document_id(),
        *(F.col(name).cast("string") for name in GROUP_COLUMNS),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.lit(1).cast("bigint").alias("change"),
    )


def _compute_net_changes(changes: DataFrame, batch_id: int) -> DataFrame:
    net_changes = changes.groupBy(*_COUNT_COLUMNS).agg(F.sum("change").alias("change"))
    return net_changes.filter(F.col("change") != 0).withColumn("batch", F.lit(batch_id))


def _negate_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("change", -F.col("change"))


def _null_safe_filter_join(journal: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run a semi or anti join, wrapping the join keys in a struct so that nulls compare equal."""
    join_key = F.struct(*keys.columns).alias("key")
    distinct_keys = keys.select(join_key).distinct()
    return join_small(journal.select("*", join_key), distinct_keys, ["key"], how).drop(
        "key"
    )
