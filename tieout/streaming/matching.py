"""Streaming jobs that deduplicate or match incoming postings against all previously received postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tieout.functions.amounts import AMOUNT_TYPE
from tieout.functions.codes import none_null
from tieout.intercompany.lines import select_trade_lines
from tieout.operators.ledger import CLEANED_COLUMNS, clean_ledger_lines
from tieout.operators.skew import many_to_many_join
from tieout.storage.scratch import materialize
from tieout.storage.stored_table import StoredTable
from tieout.streaming.base import StreamingJob, for_each_batch

_POSTING_KEY = (
    "ru",
    "document_number",
    "item_no",
    "gl_account",
    "t1",
    "pe",
    "p_amount",
)

# These expressions evaluate to the same values for a line and its offsetting line.
_TRADE_JOIN_KEY = (
    "least(ru, t1)",
    "greatest(ru, t1)",
    "reference_no",
    "document_currency",
    "abs(amount_doc)",
)
_MIN_DAYS_PER_MONTH = 28


class PostingDeduplication(StreamingJob):
    """Deduplicates postings across micro-batches, regardless of how late the duplicates arrive."""

    reads = (*CLEANED_COLUMNS, "document_number", "item_no", "gl_account")

    def __init__(self, ledger_lines: DataFrame, folder: str):
        super().__init__(ledger_lines, folder)
        self._postings = StoredTable(self.spark, f"{folder}/postings", key=_POSTING_KEY)

    def writers(self) -> dict[str, DataStreamWriter]:
        postings_df = (
            clean_ledger_lines(self.source)
            .filter(none_null(["ru", "document_number"]))
            .select(*_POSTING_KEY)
        )
        self._postings.start_empty(postings_df.schema)
        return {"postings": for_each_batch(postings_df, self._store)}

    def result(self) -> DataFrame:
        return self._postings.read()

    def _store(self, postings_df: DataFrame, batch_name: str) -> None:
        if self._postings.has_batch(batch_name):
            return
        # Deduplicate before the shuffle so that postings are unique on both sides.
        incoming_df = materialize(postings_df.distinct(), "batch")
        existing_df = self._postings.matching(
            incoming_df, self._postings.months_of(incoming_df)
        )
        self._postings.append(incoming_df.subtract(existing_df), batch_name)


class IntercompanyMatching(StreamingJob):
    """Matches each seller line to every offsetting buyer line posted within ``max_days_apart`` days of it."""

    reads = (*CLEANED_COLUMNS, "reference_no", "document_currency")

    def __init__(self, ledger_lines: DataFrame, folder: str, max_days_apart: int = 14):
        super().__init__(ledger_lines, folder)
        self._reach = max_days_apart
        self._lines = StoredTable(self.spark, f"{folder}/lines", key=_TRADE_JOIN_KEY)
        self._pairs = StoredTable(self.spark, f"{folder}/pairs")

    def writers(self) -> dict[str, DataStreamWriter]:
        lines_df = select_trade_lines(clean_ledger_lines(self.source)).filter(
            F.isnotnull("reference_no")
        )
        self._lines.start_empty(lines_df.schema)
        self._pairs.start_empty(
            match_intercompany_lines(
                self._lines.read(()), self._lines.read(()), self._reach
            ).schema
        )
        return {"pairs": for_each_batch(lines_df, self._store)}

    def result(self) -> DataFrame:
        return self._pairs.read().drop("pe")

    def _store(self, lines_df: DataFrame, batch_name: str) -> None:
        if self._lines.has_batch(batch_name):
            return
        staged = self._lines.stage(lines_df)
        # Commit the pairs first: if the job stops between the two commits, the retry still treats the lines as new.
        if not self._pairs.has_batch(batch_name):
            max_offset = self._reach // _MIN_DAYS_PER_MONTH + 1
            months = staged.layer.months
            candidate_months = {
                (month + offset - 1) % 12 + 1
                for month in months
                for offset in range(-max_offset, max_offset + 1)
            }
            incoming_df = self._lines.read_staged(staged)
            # Add only this batch's seller lines to the candidates, so pairs within the batch are matched once.
            candidates_df = self._lines.matching(incoming_df, candidate_months).union(
                incoming_df.filter(F.col("amount_doc") < 0)
            )
            self._pairs.append(
                match_intercompany_lines(candidates_df, incoming_df, self._reach),
                batch_name,
            )
        self._lines.commit(staged, batch=batch_name)


def match_intercompany_lines(
    candidates_df: DataFrame, incoming_df: DataFrame, reach: int
) -> DataFrame:
    """Return all pairs of offsetting candidate and incoming lines posted at most ``reach`` days apart.

    The join key combines the offsetting values with a date bucket to avoid comparing lines with distant
    posting dates. In the result, ``pe`` is the seller's posting date.
    """
    day = F.unix_date("pe")
    amount = F.col("amount_doc")
    date_bucket, min_bucket, max_bucket = (
        F.floor((day + offset) / (2 * reach + 1)) for offset in (0, -reach, reach)
    )
    line = F.struct("source_file", "row_idx", "ru", "pe")
    join_keys = [
        "ru",
        "t1",
        "reference_no",
        "document_currency",
        "amount_doc",
        "day_range",
    ]
    keyed_candidates_df = candidates_df.select(*join_keys[:-1], date_bucket, line).toDF(
        *join_keys, "candidate"
    )
    keyed_incoming_df = incoming_df.select(
        "t1",
        "ru",
        "reference_no",
        "document_currency",
        -amount,
        F.explode(F.sequence(min_bucket, max_bucket)),
        line,
    ).toDF(*join_keys, "arrived")

    matched_df = many_to_many_join(
        keyed_candidates_df, keyed_incoming_df, join_keys
    ).withColumns(
        {
            "seller": F.when(amount < 0, F.col("candidate")).otherwise(
                F.col("arrived")
            ),
            "buyer": F.when(amount < 0, F.col("arrived")).otherwise(F.col("candidate")),
        }
    )
    return matched_df.selectExpr(
        "seller.source_file AS seller_file",
        "seller.row_idx AS seller_row_idx",
        "buyer.source_file AS buyer_file",
        "buyer.row_idx AS buyer_row_idx",
        "seller.ru AS seller_ru",
        "buyer.ru AS buyer_ru",
        "reference_no",
        f"CAST(abs(amount_doc) AS {AMOUNT_TYPE}) AS amount",
        "datediff(buyer.pe, seller.pe) AS days_apart",
        "seller.pe AS pe",
    ).filter(F.abs("days_apart") <= reach)
