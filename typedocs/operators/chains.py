"""Re-posting chains: connected groups of files that share a class code or a title.

Every file is linked to the least file of each of its keys, one link for each
file and key, so a key that very many files share gives a star and not all
pairs. The connected components of these links are the chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedocs.operators.components import connected_components


def connected_chains(links: DataFrame) -> DataFrame:
    """``links``: ``path, key`` rows (a path may have no key: key null).

    Returns ``path, chain, chain_size``: chain is the least path of its
    component, chain_size the number of paths in it.
    """
    keyed = links.where(F.col("key").isNotNull())
    least = keyed.groupBy("key").agg(F.min("path").alias("b"))
    groups = connected_components(keyed.join(least, "key").select(F.col("path").alias("a"), "b"))
    paths = links.select("path").distinct()
    labels = paths.join(groups, paths.path == groups.node, "left").select(
        "path", F.coalesce("component", "path").alias("chain")
    )
    sizes = labels.groupBy("chain").agg(F.count(F.lit(1)).alias("chain_size"))
    return labels.join(sizes, "chain").select("path", "chain", "chain_size")


def chain_titles(labels: DataFrame, files: DataFrame) -> DataFrame:
    """Per non-blank title of ``files`` (``path, title``): its chain, the
    chain's size and number of titles, and how many files have the title.

    Equal titles always share a chain, so each title gives one row.
    """
    titled = labels.join(files.where(F.col("title") != "").select("path", "title"), "path")
    per_title = titled.groupBy("title").agg(
        F.min("chain").alias("chain"), F.min("chain_size").alias("chain_size"), F.count(F.lit(1)).alias("files")
    )
    titles = per_title.groupBy("chain").agg(F.count(F.lit(1)).alias("chain_titles"))
    return per_title.join(titles, "chain").select("title", "chain", "chain_size", "chain_titles", "files")
