"""Checks on the delivered ledger files and their postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null, total
from tieout.functions.codes import none_null
from tieout.functions.dates import days_after_month_end, month_start, parse_date
from tieout.layouts import LEDGER, LINE_ID
from tieout.operators.ledger import validate_ledger_lines
from tieout.operators.skew import (
    lookup_join,
    get_rows_per_task,
    with_row_number,
    with_running_sum,
)
from tieout.settings import Settings
from tieout.sources.blocks import non_empty_headers
from tieout.sources.delimited import read_csv_headers
from tieout.sources.files import filter_csv_files
from tieout.sources.readers import COMMA
from tieout.sources.workbooks import read_workbook_headers
from tieout.storage.sizes import estimate_partition_count


def check_layouts(workbooks: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Every ledger file's header against the expected one: what is missing and what is extra."""
    headers = read_workbook_headers(workbooks).withColumn("kind", F.lit("workbook"))
    headers = headers.unionByName(
        read_csv_headers(filter_csv_files(staged_files), COMMA).withColumn(
            "kind", F.lit("staged")
        )
    )

    def without(these: Column, those: Column) -> Column:
        return F.sort_array(F.array_except(these, those))

    missing = without(F.lit(LEDGER.required_headers), non_empty_headers())
    status = (
        F.when(F.isnull("header"), "unreadable")
        .when(F.size(missing) > 0, "incomplete")
        .otherwise("ok")
    )
    return headers.select(
        "kind",
        "file_path",
        status.alias("status"),
        missing.alias("missing_required"),
        without(F.lit(LEDGER.optional_headers), non_empty_headers()).alias(
            "missing_optional"
        ),
        without(non_empty_headers(), F.lit(list(LEDGER.headers.values()))).alias(
            "extra_headers"
        ),
    )


def stage_counts(
    ledger_lines: DataFrame, account_map: DataFrame, last_month: int
) -> DataFrame:
    """Per file, the rows and distinct codes after each step, showing where lines are lost or multiplied."""
    entries = account_map.groupBy(F.col("sap_local").alias("gl_account")).agg(
        F.count("*").alias("entries"), F.count("sap_cons").alias("targets")
    )
    lines = lookup_join(
        validate_ledger_lines(ledger_lines), entries, ["gl_account"], spread_by=LINE_ID
    )
    rows = F.coalesce("entries", F.lit(1))
    is_kept = _is_valid_within_cutoff(last_month)

    def count_rows(number: Column, where: Column) -> Column:
        return F.sum(F.when(where, number).otherwise(0))

    sums = {
        "lines_read": F.count("*"),
        "lines_valid": F.count_if("is_valid"),
        "rows_mapped": count_rows(rows, F.col("is_valid")),
        "rows_out": count_rows(rows, is_kept),
        "rows_unmapped": count_rows(rows - F.coalesce("targets", F.lit(0)), is_kept),
        "amount_out": total(F.col("p_amount") * rows, is_kept),
    }
    # Summing per code first spares the three distinct counts from each taking a copy of every line.
    by_code = lines.groupBy("source_file", "ru", "order_no").agg(
        *(sums[name].alias(name) for name in sums)
    )
    return by_code.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in sums),
        F.count_distinct("ru").alias("companies_in"),
        F.count_distinct(F.when(F.col("rows_out") > 0, F.col("ru"))).alias(
            "companies_out"
        ),
        F.count_distinct("order_no").alias("orders_in"),
    )


def file_codes(ledger_lines: DataFrame, last_month: int) -> DataFrame:
    """Each file's company codes and orders, with their lines before and after cleaning and the cut-off."""
    codes = F.create_map(F.lit("company"), "ru", F.lit("order"), "order_no")
    return (
        validate_ledger_lines(ledger_lines)
        .withColumn("is_kept", _is_valid_within_cutoff(last_month))
        .select("source_file", "is_kept", F.explode(codes).alias("code_kind", "code"))
        .filter(F.isnotnull("code"))
        .groupBy("source_file", "code_kind", "code")
        .agg(
            F.count("*").alias("lines_before"),
            F.count_if("is_kept").alias("lines_after"),
        )
    )


def posting_months(ledger_lines: DataFrame, settings: Settings) -> DataFrame:
    """Each file's posting months, the last unit master that it needs, and its lines of other years."""
    day = F.when(F.col("is_valid"), F.col("pe"))
    latest = F.max(F.month(day))
    return (
        validate_ledger_lines(ledger_lines)
        .groupBy("source_file")
        .agg(
            F.sort_array(F.collect_set(F.month(day))).alias("month_list"),
            F.when(latest > settings.last_month, settings.last_month)
            .otherwise(latest)
            .alias("last_needed"),
            F.count_if(F.year(day) != settings.year).alias("other_year_lines"),
        )
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Postings delivered more than once, and the amount by which the copies overstate them.

    Nearly every posting is a group of its own, so the rows are dealt out before they are grouped, to a number of
    tasks that grows with them. Copies are first counted per stretch of a file, so that no task gets too many.
    """
    key = ("ru", "document_number", "gl_account", "pe", "p_amount", "item_no")
    tasks = estimate_partition_count(postings)
    by_file = (
        postings.filter(none_null(["ru", "document_number"]))
        .withColumn(
            "stretch",
            F.floor(F.col("row_idx") / get_rows_per_task(postings.sparkSession)),
        )
        .repartition(tasks, *key, "source_file", "stretch")
        .groupBy(*key, "source_file", "stretch")
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("received_at"))
        .repartition(tasks, *key)
        .groupBy(*key, "source_file")
        .agg(F.sum("copies").alias("copies"), F.min("received_at").alias("received_at"))
    )
    return (
        by_file.groupBy(*key)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("file_count"),
            F.min(F.struct("received_at", "source_file"))["source_file"].alias(
                "first_file"
            ),
        )
        .filter(F.col("copies") > 1)
        .withColumn(
            "excess_amount", zero_if_null(F.col("p_amount") * (F.col("copies") - 1))
        )
    )


def count_late_postings(postings: DataFrame, grace_days: int = 5) -> DataFrame:
    """Per unit and month, the postings entered more than the grace period after the month's end."""
    delay = days_after_month_end("entered_on", "pe")
    is_late = delay > grace_days
    return (
        postings.filter(F.isnotnull("ru"))
        .withColumn("pe", month_start("pe"))
        .groupBy("ru", "pe")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("entered_on")).alias("undated_lines"),
            F.count_if(is_late).alias("late_lines"),
            total("p_amount", is_late).alias("late_amount"),
            F.max(F.when(is_late, delay)).alias("max_delay"),
        )
    )


def find_number_gaps(ledger_lines: DataFrame, yearly: bool = False) -> DataFrame:
    """The ranges of document numbers that a company skips between its first and its last, as lost files leave them.

    Rejected lines count as delivered. Numbers that are not plain digits belong to no sequence.

    Args:
        yearly: Whether the companies start their numbers again in each posting ``year``. If they count on across
            years, that column is null. With yearly numbers, a line without a readable date belongs to no sequence.
    """
    year = (
        F.year(parse_date(F.col("posting_date"))) if yearly else F.lit(None).cast("int")
    )
    is_in_sequence = F.isnotnull("company_code") & F.col("document_number").rlike(
        r"\A[0-9]{1,18}\z"
    )
    number = F.col("document_number").try_cast("bigint").alias("number")
    sequence = ["company_code", "year"]
    lines = ledger_lines.filter(is_in_sequence & (year.isNotNull() | F.lit(not yearly)))
    numbers = lines.select("company_code", year.alias("year"), number).distinct()
    # A number covers the span from itself to the next. An edge that two spans share lies inside a run.
    edges = (
        numbers.select(
            *sequence, F.explode(F.array("number", F.col("number") + 1)).alias("edge")
        )
        .groupBy(*sequence, "edge")
        .count()
        .filter(F.col("count") == 1)
    )
    # Edges alternate between the start and the end of a run, so the 2nd and 3rd enclose a gap, and so on.
    return (
        with_row_number(edges, sequence, ["edge"], "position")
        .groupBy(*sequence, F.shiftright("position", 1).alias("gap"))
        .agg(
            F.min("edge").alias("first_missing"),
            (F.max("edge") - 1).alias("last_missing"),
        )
        .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1)
        .filter(F.col("missing_count") > 0)
        .drop("gap")
    )


def find_rate_outliers(postings: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Postings whose local and document amounts imply a rate far from their month's median for the two currencies.

    In a single currency the rate must be 1, so this also finds an amount whose decimal comma was taken
    for a thousands separator. Document amounts below 1 are mostly rounding and are left out.
    """
    currencies = ("document_currency", "local_currency")
    shown = (*LINE_ID, "ru", "pe", *currencies, "amount_doc", "p_amount")
    rate = F.col("p_amount").cast("double") / F.col("amount_doc").cast("double")
    rated = postings.filter(
        none_null([*currencies, "p_amount"]) & (F.abs("amount_doc") >= 1)
    ).select(*shown, rate.alias("rate"), month_start("pe").alias("month"))

    market = [*currencies, "month"]
    foreign = (
        rated.filter(F.col("document_currency") != F.col("local_currency"))
        .groupBy(*market, "rate")
        .count()
    )
    medians = (
        with_running_sum(
            foreign, market, ["rate"], F.col("count"), "so_far", total_as="lines"
        )
        .filter(2 * F.col("so_far") >= F.col("lines"))
        .groupBy(*market)
        .agg(F.min("rate").alias("usual_rate"))
    )
    compared = lookup_join(rated, medians, market, spread_by=LINE_ID).fillna(
        {"usual_rate": 1.0}
    )
    is_off = F.abs(F.col("rate") - F.col("usual_rate")) > tolerance * F.abs(
        "usual_rate"
    )
    return compared.filter(is_off).select(*shown, "rate", "usual_rate")


def _is_valid_within_cutoff(last_month: int) -> Column:
    return F.col("is_valid") & (F.month("pe") <= last_month)
