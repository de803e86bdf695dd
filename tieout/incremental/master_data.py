"""Account map and unit master corrections for a stored enriched ledger.

Each stored row also holds its line ID, the original partner value and all group accounts of its posting.
A correction can therefore detect changed postings in one pass, without the raw lines, and write only those.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.functions.dates import month_start
from tieout.layouts import ENRICHED_LEDGER_COLUMNS, LINE_ID, UNIT_ATTRIBUTES
from tieout.operators import ledger
from tieout.plans.books import Books
from tieout.storage.scratch import materialize, scratch_scope
from tieout.storage.stored_table import StoredTable

_LOOKUP_COLUMNS = ("mapped_to", *UNIT_ATTRIBUTES, "t1_method")
_AGGREGATE_KEY = ("ru", "ac", "scope_code", "conso_method", "t1_method", "pe")


def ledger_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, key=LINE_ID)


def initialize_ledger(table: StoredTable, books: Books) -> None:
    """Create the table from the enriched ledger in ``books`` if it does not exist."""
    if not table.exists():
        with scratch_scope():
            table.append(
                _to_storage_schema(
                    _enrich_postings(
                        ledger.filter_through_month(
                            books.postings, books.settings.last_month
                        ),
                        books,
                    )
                )
            )


def apply_master_data(table: StoredTable, corrected_books: Books) -> None:
    """Re-enrich the stored rows with the corrected account map, unit master and aliases in a single commit.

    The result is independent of earlier corrections, so the update is idempotent and safe to restart.
    """
    postings = table.read().filter(F.coalesce("map_entry", F.lit(0)) == 0)
    unenriched = postings.withColumn("before", F.struct(*_LOOKUP_COLUMNS)).drop(
        *_LOOKUP_COLUMNS, "ac", "map_entry"
    )
    with scratch_scope():
        changed = _enrich_postings(unenriched, corrected_books).filter(
            F.col("before") != F.struct(*_LOOKUP_COLUMNS)
        )
        changed = materialize(_to_storage_schema(changed), "restated")
        if not changed.isEmpty():
            table.merge(changed)


def moved_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return monthly row counts and amounts that differ between two ledgers, by unit, account, scope and methods."""
    combined = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    return (
        combined.withColumn("pe", month_start("pe"))
        .groupBy(*_AGGREGATE_KEY)
        .agg(
            F.count_if(~is_new).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
            total("p_amount", ~is_new).alias("old_amount"),
            total("p_amount", is_new).alias("new_amount"),
        )
        .filter(
            (F.col("old_rows") != F.col("new_rows"))
            | (F.col("old_amount") != F.col("new_amount"))
        )
    )


def _enrich_postings(postings: DataFrame, books: Books) -> DataFrame:
    """Enrich postings, keeping one row per posting with its group accounts in the ``mapped_to`` array."""
    group_accounts = F.sort_array(F.collect_list(F.struct("sap_cons")))["sap_cons"]
    account_map = (
        books.input("account_map")
        .groupBy("sap_local")
        .agg(group_accounts.alias("sap_cons"))
    )
    return ledger.enrich_postings(
        postings, account_map, books.unit_entries
    ).withColumnRenamed("ac", "mapped_to")


def _to_storage_schema(postings: DataFrame) -> DataFrame:
    exploded = postings.select(
        "*", F.posexplode_outer("mapped_to").alias("map_entry", "ac")
    )
    return exploded.select(
        *LINE_ID, *ENRICHED_LEDGER_COLUMNS, "named_partner", "mapped_to", "map_entry"
    )
