"""Friend suggestions: for every user, the k non-friends sharing the most friends.

Two users are candidates when some id is in both of their lists. Pairing up everyone who
lists the same id would be quadratic for hub ids that almost everyone lists, so shared ids
are split by how many users list them:

* *light* ids (at most ``hub_threshold`` listers): candidate pairs are enumerated per id,
  at most ``hub_threshold``^2 pairs each, and counted with a partial aggregate;
* *hub* ids: each user's hubs form a signature. A candidate reached only through hubs scores
  |hubs(u) & hubs(v)|, which is the same for every member v of a signature class, so only
  the lowest ids of each class can make a user's top k. For user u and class s we fetch the
  first k + c members of s by id, where c counts the members u must skip (itself, friends in
  either direction, and light candidates, which are scored in full separately).

Both kinds meet in one top-k per user, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.cleaning import friend_edges
from tessera.operators.ordering import with_position
from tessera.workspace import checkpoint_root

DEFAULT_K = 10
#: Users in a block of those who list the same id.
LISTER_BLOCK = 500


def default_hub_threshold(n_edges: int) -> int:
    """Ids listed by more than sqrt(edges) users are hubs; there are at most sqrt(edges) of them."""
    return max(1, int(math.isqrt(max(n_edges, 1))))


def friend_suggestions(adjacency: DataFrame, k: int = DEFAULT_K,
                       hub_threshold: int | None = None) -> DataFrame:
    """``user_id, rank, suggested_id, n_mutual`` for every user with at least one candidate."""
    edges = friend_edges(adjacency).select(F.col("user_id").alias("u"), F.col("friend_id").alias("w"))
    checkpoint_root(adjacency.sparkSession)
    if hub_threshold is None:
        hub_threshold = default_hub_threshold(edges.count())
    listers = edges.groupBy("w").agg(F.count(F.lit(1)).alias("n_listers"))
    # At most edges / hub_threshold rows by construction.
    hubs = F.broadcast(listers.where(F.col("n_listers") > hub_threshold).select("w"))

    # The users who list an id are cut into blocks, and each pair of blocks meets by itself: the
    # pairs of an id that many users list are made by many tasks.
    light = edges.join(hubs, "w", "left_anti").join(listers, "w").select(
        "u", "w", F.ceil(F.col("n_listers") / LISTER_BLOCK).cast("int").alias("n"))
    own, other = F.pmod(F.xxhash64("u"), F.col("n")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    rows = light.select("w", "u", own.alias("row"), other.alias("column"))
    columns = light.select("w", F.col("u").alias("v"), own.alias("column"), other.alias("row"))
    light_pairs = (rows.join(columns, ["w", "row", "column"])
                   .where(F.col("u") != F.col("v"))
                   .groupBy("u", "v").agg(F.count(F.lit(1)).alias("n_light")))
    # The largest intermediate; it is read twice below, so it is computed once.
    light_pairs = light_pairs.checkpoint(eager=True)

    signatures = (edges.join(hubs, "w", "left_semi").groupBy("u")
                  .agg(F.array_sort(F.collect_list("w")).alias("sig"))).checkpoint(eager=True)
    sig_u = signatures.select("u", F.col("sig").alias("sig_u"))
    sig_v = signatures.select(F.col("u").alias("v"), F.col("sig").alias("sig_v"))

    friends = edges.select("u", F.col("w").alias("v")).unionByName(
        edges.select(F.col("w").alias("u"), F.col("u").alias("v")))
    scored_light = (light_pairs.join(friends, ["u", "v"], "left_anti")
                    .join(sig_u, "u", "left").join(sig_v, "v", "left")
                    .select("u", "v", (F.col("n_light") + F.coalesce(F.size(F.array_intersect(
                        "sig_u", "sig_v")), F.lit(0))).alias("n_mutual")))

    # Signature classes: members numbered 1.. by id inside each class.
    members = sig_v.withColumn("cls", F.array_join("sig_v", ","))
    numbered = with_position(members.select("cls", "v"), [F.col("cls"), F.col("v")], "gpos")
    starts = numbered.groupBy("cls").agg(F.min("gpos").alias("start"))
    in_class = numbered.join(starts, "cls").select(
        "cls", "v", (F.col("gpos") - F.col("start") + 1).alias("pos"))
    class_hubs = members.select("cls", F.explode("sig_v").alias("w")).distinct()

    # Classes each user shares a hub with, and the hub-only score there.
    user_classes = (signatures.select("u", F.explode("sig").alias("w"))
                    .join(class_hubs, "w")
                    .groupBy("u", "cls").agg(F.count(F.lit(1)).alias("n_mutual")))
    skipped = (friends.unionByName(light_pairs.select("u", "v"))
               .unionByName(adjacency.select(F.col("user_id").alias("u"),
                                             F.col("user_id").alias("v")))
               .distinct())
    skipped_per_class = (skipped.join(members.select("v", "cls"), "v")
                         .groupBy("u", "cls").agg(F.count(F.lit(1)).alias("n_skip")))
    wanted = (user_classes.join(skipped_per_class, ["u", "cls"], "left")
              .select("u", "cls", "n_mutual",
                      F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("n_skip", F.lit(0))))
                      .alias("pos")))
    scored_hub = (wanted.join(in_class, ["cls", "pos"])
                  .join(skipped, ["u", "v"], "left_anti")
                  .select("u", "v", "n_mutual"))

    candidates = scored_light.unionByName(scored_hub).where(F.col("n_mutual") > 0)
    order = Window.partitionBy("u").orderBy(F.desc("n_mutual"), F.col("v"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("u").alias("user_id"), F.col("rank").cast("int"),
                         F.col("v").alias("suggested_id"), F.col("n_mutual").cast("int"))
