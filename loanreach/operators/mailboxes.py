"""Find people linked by shared e-mail addresses, such as household, reassigned or placeholder addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from loanreach.functions.values import address
from loanreach.operators import graph
from loanreach.operators.exclusions import get_blacklisted_addresses, get_distinct_ruts
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.operators.skew import join_lookup
from loanreach.sources.scratch import materialize


def _build_email_links(members: DataFrame) -> DataFrame:
    """Return distinct pairs of person (``node``) and address (``hub``, null if missing) across all periods."""
    people = filter_valid_ruts(members, "afiliado_rut")
    return materialize(
        people.select(
            col("rut").alias("node"), address("email").alias("hub")
        ).distinct()
    )


def cluster_by_mailbox(members: DataFrame) -> DataFrame:
    """Return each person's cluster, identified by its minimum RUT, with the cluster's person and address counts."""
    links = _build_email_links(members)
    clustered_links = graph.with_component(
        links, graph.find_connected_components(links.dropna())
    )
    cluster_stats = clustered_links.groupBy("component").agg(
        count_distinct("node").alias("cluster_size"),
        count_distinct("hub").alias("n_addresses"),
    )
    return join_lookup(
        clustered_links.select("node", "component").distinct(),
        cluster_stats,
        "component",
    ).select(
        col("node").alias("rut"),
        col("component").alias("cluster_id"),
        "cluster_size",
        "n_addresses",
    )


def trace_blacklist(members: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return blacklisted people and everyone linked to them, with the nearest blacklisted person and hop count."""
    links = _build_email_links(members)
    rut_matches = join_lookup(
        links, get_distinct_ruts(blacklist).toDF("node"), "node", "left_semi"
    )
    address_matches = join_lookup(
        links, get_blacklisted_addresses(blacklist).toDF("hub"), "hub", "left_semi"
    )
    blacklisted = rut_matches.unionByName(address_matches).select("node").distinct()
    return graph.find_nearest_seeds(links.dropna(), blacklisted).toDF(
        "rut", "hops", "nearest_listed"
    )
