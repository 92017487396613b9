"""Company ids that share a normalised name, grouped into connected components.

The graph is bipartite: company ids on one side, normalised names on the
other, with a link wherever a companies row or a postings row carries both.
Components are found by iterative minimum-label propagation over the links:
each round every name takes the smallest label among its ids, every id the
smallest label among its names, and then every id jumps to its label's own
label (pointer jumping), which shortens long chains by half each round.
Each round is a few partial aggregations and joins, so a name shared by a
large share of all ids is reduced map-side; lineage is cut every round with
a reliable checkpoint in the session's shared checkpoint folder, so a lost
executor recomputes at most one round.  The loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import normalise_name
from hirelake.session import ensure_checkpoint_dir


def name_links(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct (company_id, normalised name) links from both tables."""
    a = companies.select("company_id", normalise_name(F.col("name")).alias("name_key"))
    b = postings.select("company_id", normalise_name(F.col("company_name")).alias("name_key"))
    return (
        a.unionByName(b)
        .where(F.col("company_id").isNotNull() & (F.col("company_id") != 0) & F.col("name_key").isNotNull())
        .distinct()
    )


def company_nodes(companies: DataFrame, postings: DataFrame) -> DataFrame:
    ids = companies.select("company_id").unionByName(postings.select("company_id"))
    return ids.where(F.col("company_id").isNotNull() & (F.col("company_id") != 0)).distinct()


def propagate_min_labels(links: DataFrame, node: str = "company_id", hub: str = "name_key") -> DataFrame:
    """Every linked node and `label`, the smallest node it is connected to."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(node, hub).checkpoint()
    labels = links.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        hub_label = links.join(labels, node).groupBy(hub).agg(F.min("label").alias("_hub_label"))
        candidate = links.join(hub_label, hub).groupBy(node).agg(F.min("_hub_label").alias("_candidate"))
        propagated = labels.join(candidate, node, "left").select(
            node, F.least("label", F.coalesce("_candidate", "label")).alias("label"), F.col("label").alias("_old")
        )
        parents = propagated.select(F.col(node).alias("label"), F.col("label").alias("_parent"))
        updated = (
            propagated.join(parents, "label", "left")
            .select(node, F.least("label", F.coalesce("_parent", "label")).alias("label"), "_old")
            .withColumn("_changed", F.col("label") < F.col("_old"))
            .drop("_old")
            .checkpoint()
        )
        labels = updated.drop("_changed")
        if updated.where("_changed").isEmpty():
            return labels


def company_name_components(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """One row per company id: its component's smallest id and the component size."""
    labels = propagate_min_labels(name_links(companies, postings))
    nodes = company_nodes(companies, postings)
    assigned = nodes.join(labels, "company_id", "left").select(
        "company_id", F.coalesce("label", "company_id").alias("component_id")
    )
    sizes = assigned.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component_id").select("company_id", "component_id", "component_size")
