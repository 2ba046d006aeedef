"""Connected components in Spark, using hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from fare_engine.llm.frames import Materializer


def find_component_roots(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Given (node, partner) edges, return each non-root node's ``root``: the smallest node in its component.

    A node's parent is its smallest neighbour with a lower id. Each iteration redirects the parent edge to the
    grandparent and moves every other edge to the parents of its endpoints. This preserves the components, never
    increases the edge count, and halves path lengths until every component is a star.
    """
    edges = materialize(_canonicalize_edges(links, col("node"), col("partner")))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("partner").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("partner", "partners_parent"), "partner", "left"
        )
        is_parent_edge = col("partner") == col("parent")
        if not edges_with_parents.where(
            ~is_parent_edge | col("partners_parent").isNotNull()
        ).count():
            return parents.withColumnRenamed("parent", "root")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = materialize(
            _canonicalize_edges(
                edges_with_parents, new_src, coalesce("partners_parent", "partner")
            )
        )


def _canonicalize_edges(links: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("partner")
    )
    return edges.where(col("node") != col("partner")).distinct()
