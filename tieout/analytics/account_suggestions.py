"""Suggest a group account for each local account based on its posting text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.storage.scratch import materialize

# Sentinel term added to every posting so that each account joins to every candidate, even if it has no text.
_PRIOR_TERM = "*"

# Fixed-point scale for term weights. Integer weights let an account's contribution be subtracted exactly.
_SHARE_SCALE = 10_000

# Fixed-point scale for scores. Integer sums are order-independent, which keeps tie-breaking deterministic.
_SCORE_SCALE = 10**9

# Additive smoothing, as a fraction of a candidate's postings.
_SMOOTHING = 0.01

# Cap on an account's effective posting count, which keeps the confidence from saturating.
_MAX_EVIDENCE = 10


def suggest_accounts(postings: DataFrame, account_map: DataFrame) -> DataFrame:
    """For each local account, suggest the group account whose other local accounts have the most similar postings.

    Uses a naive Bayes model over the words, document type and sign of the postings. Scoring is leave-one-out:
    a mapped account's own postings are subtracted from its group account's counts, so its suggestion is an
    out-of-sample prediction, and a mismatch with ``known_ac`` may indicate an incorrect mapping.
    ``confidence`` is the top candidate's normalized likelihood.

    Each term joins to each group account at most once, so the fan-out per term is bounded by the chart of accounts.
    """
    term_counts = postings.filter(F.isnotnull("gl_account")).select(
        "gl_account", F.explode(_extract_terms()).alias("term")
    )
    term_counts = materialize(
        term_counts.groupBy("gl_account", "term").count(), "terms"
    )
    line_counts = term_counts.filter(F.col("term") == _PRIOR_TERM).selectExpr(
        "gl_account", "count AS line_count"
    )
    accounts = lookup_join(
        line_counts, _get_unambiguous_mappings(account_map), ["gl_account"]
    )

    # Normalize by line count so that a high-volume local account does not dominate its group account.
    weight = F.ceil(F.col("count") * _SHARE_SCALE / F.col("line_count"))
    terms = lookup_join(term_counts, accounts, ["gl_account"]).withColumn(
        "weight", weight
    )
    return accounts.join(
        _select_best_candidates(_score_candidates(terms, _fit_model(terms))),
        "gl_account",
        "left",
    )


def _get_unambiguous_mappings(account_map: DataFrame) -> DataFrame:
    unique_target = F.when(F.min("sap_cons") == F.max("sap_cons"), F.min("sap_cons"))
    return account_map.groupBy(F.col("sap_local").alias("gl_account")).agg(
        unique_target.alias("known_ac")
    )


def _fit_model(terms: DataFrame) -> DataFrame:
    """Compute each candidate group account's per-term weight (``seen``) and total weight (``size``)."""
    by_candidate = terms.filter(F.isnotnull("known_ac")).groupBy(
        "term", F.col("known_ac").alias("candidate")
    )
    term_weights = materialize(by_candidate.agg(F.sum("weight").alias("seen")), "model")
    candidate_sizes = term_weights.filter(F.col("term") == _PRIOR_TERM).selectExpr(
        "candidate", "seen AS size"
    )
    return lookup_join(term_weights, candidate_sizes, ["candidate"])


def _score_candidates(terms: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the leave-one-out log-likelihood of each account under each candidate."""
    is_current_mapping = F.col("candidate").eqNullSafe(F.col("known_ac"))
    term_weight = F.col("seen") - F.when(is_current_mapping, F.col("weight")).otherwise(
        0
    )
    candidate_size = F.col("size") - F.when(is_current_mapping, _SHARE_SCALE).otherwise(
        0
    )
    effective_count = (
        F.col("weight") / _SHARE_SCALE * F.least("line_count", F.lit(_MAX_EVIDENCE))
    )
    log_odds = (
        effective_count
        * F.log1p(term_weight / candidate_size / _SMOOTHING)
        * _SCORE_SCALE
    ).cast("bigint")
    matched_terms = lookup_join(terms, model, ["term"], "inner").filter(
        candidate_size > 0
    )
    return matched_terms.groupBy("gl_account", "candidate").agg(
        F.sum(log_odds).alias("score")
    )


def _select_best_candidates(scores: DataFrame) -> DataFrame:
    relative_score = F.col("score") - F.max("score").over(
        Window.partitionBy("gl_account")
    )
    likelihood = (F.exp(F.col("behind") / _SCORE_SCALE) * _SCORE_SCALE).cast("bigint")
    return (
        scores.withColumn("behind", relative_score)
        .groupBy("gl_account")
        .agg(
            F.min(F.when(F.col("behind") == 0, F.col("candidate"))).alias(
                "suggested_ac"
            ),
            (_SCORE_SCALE / F.sum(likelihood)).alias("confidence"),
        )
    )


def _extract_terms() -> Column:
    """Extract a posting's distinct terms. Uppercasing first also case-folds letters such as ß."""
    normalized_text = F.lower(F.upper(F.coalesce("line_text", F.lit(""))))
    words = F.regexp_extract_all(normalized_text, F.lit(r"\p{L}{2,}"), 0)
    type_term = F.concat(F.lit("type:"), "document_type")
    sign_term = F.concat(F.lit("sign:"), F.signum("p_amount"))
    return F.array_union(
        words, F.array_compact(F.array(F.lit(_PRIOR_TERM), type_term, sign_term))
    )
