"""Detection of document reversal chains, including reversals that are themselves reversed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.functions.codes import none_null
from tieout.operators.graph import connected_components
from tieout.operators.skew import lookup_join, with_group_totals
from tieout.storage.scratch import materialize


def find_reversal_chains(postings: DataFrame) -> DataFrame:
    """Return every reversing or reversed document with its chain's ID, size and net amount.

    A document is ``dangling`` if it references a reversal document that does not exist in its unit.
    """
    document_subtotals = materialize(
        postings.filter(none_null(["ru", "document_number"]))
        .groupBy("ru", "document_number", "reversed_with")
        .agg(total("p_amount").alias("amount")),
        "documents",
    ).withColumn("node", _node_id("document_number"))

    # Few documents are part of a reversal, so filter out the rest before the next shuffle.
    references = document_subtotals.filter(F.isnotnull("reversed_with")).select(
        "node", _node_id("reversed_with").alias("named")
    )
    reversal_nodes = references.select(
        F.explode(F.array("node", "named")).alias("node")
    ).distinct()
    documents = materialize(
        lookup_join(document_subtotals, reversal_nodes, ["node"], "left_semi")
        .groupBy("node", "ru", "document_number")
        .agg(total("amount").alias("document_amount")),
        "reversals",
    )
    edges = lookup_join(
        references, documents.selectExpr("node AS named", "true AS is_found"), ["named"]
    )
    dangling_flags = edges.groupBy("node").agg(
        F.bool_or(F.isnull("is_found")).alias("dangling")
    )

    chain_members = (
        documents.join(
            connected_components(edges.filter("is_found").select("node", "named")),
            "node",
            "left",
        )
        .join(dangling_flags, "node", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "node"),
                "dangling": F.coalesce("dangling", F.lit(False)),
            }
        )
    )
    chain_aggs = {
        "chain_id": F.min("document_number"),
        "chain_size": F.count("*"),
        "chain_amount": F.sum("document_amount"),
    }
    return with_group_totals(chain_members, ["component"], chain_aggs).select(
        "ru",
        "document_number",
        "chain_id",
        "chain_size",
        "document_amount",
        "chain_amount",
        "dangling",
    )


def _node_id(document_column: str) -> Column:
    """Build a document ID that is unique across units.

    The length prefix prevents collisions such as unit 1, document 23 with unit 12, document 3.
    """
    return F.concat_ws(":", F.length("ru"), "ru", document_column)
