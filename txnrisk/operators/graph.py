"""Trace flagged funds through the transfer graph.

The iterative algorithms write their state to the shared checkpoint directory, which keeps query plans short and
limits the cost of a lost executor to one step. Partial aggregation and salted joins handle skew from hot accounts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from txnrisk import folders
from txnrisk.functions.numbers import zero_if_null
from txnrisk.operators.alerts import is_flagged
from txnrisk.operators.components import connected_components
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.store import filter_inter_account_transfers
from txnrisk.scratch import ScratchSpace, materialize
from txnrisk.session import cached

DAMPING = 0.85
RISK_STEPS = 20
EDGES_PER_SHARD = 200_000

_CHECKPOINT_INTERVAL = 5
_RESTART_NODE = -1


def find_fraud_rings(scores: DataFrame) -> DataFrame:
    """Label each account in a flagged transfer with its ring's ID (lowest account name), size and alert count."""
    with ScratchSpace(scores.sparkSession) as scratch:
        edges = scratch.save(
            filter_inter_account_transfers(scores.filter(is_flagged()))
            .groupBy(col("nameorig").alias("a"), col("namedest").alias("b"))
            .count()
        )
        alert_counts = edges.groupBy(col("a").alias("node")).agg(
            F.sum("count").alias("alerts")
        )
        members = materialize(
            connected_components(edges, scratch).join(alert_counts, "node", "left")
        )
    rings = members.groupBy("leader").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_accounts"),
        F.sum("alerts").alias("ring_alerts"),
    )
    return join_lookup(members, materialize(rings), ["leader"]).select(
        col("node").alias("account"), "ring_id", "ring_accounts", "ring_alerts"
    )


def _shard_transfers(
    transfers: DataFrame, edges_per_shard: int, scratch: ScratchSpace
) -> DataFrame:
    """Shard the transfers of high-volume senders and add the receiver's shard count to each transfer as `shards`."""
    shard_counts = transfers.groupBy("nameorig").agg(
        ceil(count("*") / edges_per_shard).alias("shards")
    )
    hubs = scratch.save(shard_counts.filter(col("shards") > 1))
    for key, shards_column in (("nameorig", "own_shards"), ("namedest", "shards")):
        transfers = join_lookup(
            transfers, hubs.toDF(key, shards_column), [key], "left"
        ).fillna(1, [shards_column])
    shard = pmod(xxhash64("namedest", "event_time"), "own_shards").alias("shard")
    return transfers.select(
        "nameorig", shard, "namedest", "shards", "event_time", "is_fraud_pred"
    )


def _earliest_arrivals(transfers: DataFrame, hops: int) -> DataFrame:
    earliest = transfers.groupBy(col("namedest").alias("account")).agg(
        F.min("event_time").alias("reached_at"), F.max("shards").alias("shards")
    )
    return earliest.withColumn("hops", lit(hops))


def _next_frontier(
    frontier: DataFrame, transfers: DataFrame, visited: DataFrame, hops: int
) -> DataFrame:
    """Expand the frontier by one hop, keeping accounts reached earlier than by any shorter path."""
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    senders = frontier.select(col("account").alias("nameorig"), shard, "reached_at")
    outgoing = transfers.join(senders, ["nameorig", "shard"]).filter(
        col("event_time") > col("reached_at")
    )
    known_arrivals = visited.select(
        col("account").alias("known"), col("reached_at").alias("known_at")
    )
    is_already_reached = (col("account") == col("known")) & (
        col("reached_at") >= col("known_at")
    )
    return _earliest_arrivals(outgoing, hops).join(
        known_arrivals, is_already_reached, "left_anti"
    )


def trace_funds(scores: DataFrame, edges_per_shard: int = EDGES_PER_SHARD) -> DataFrame:
    """Find accounts reachable from a flagged TRANSFER via any number of TRANSFERs with strictly increasing times.

    `reached_at` is the earliest arrival and `min_hops` the shortest path length; they may come from different paths.
    The transfers are partitioned by sender once. Each hop then writes only its frontier: the accounts with a new
    or earlier arrival time.
    """
    spark = scores.sparkSession
    with ScratchSpace(spark) as scratch:
        valid_transfers = scratch.save(
            filter_inter_account_transfers(scores)
            .filter((col("type") == "TRANSFER") & col("event_time").isNotNull())
            .select("nameorig", "namedest", "event_time", "is_fraud_pred")
        )
        by_sender = _shard_transfers(
            valid_transfers, edges_per_shard, scratch
        ).repartition("nameorig", "shard")
        with cached(by_sender.sortWithinPartitions("nameorig", "shard")) as transfers:
            arrivals, paths = _earliest_arrivals(transfers.filter(is_flagged()), 1), []
            while True:
                paths.append(scratch.new_path())
                folders.write_table(arrivals, paths[-1])
                frontier, visited = (
                    folders.read_tables(spark, arrivals.schema, dirs)
                    for dirs in (paths[-1:], paths)
                )
                if frontier.isEmpty():
                    break
                arrivals = _next_frontier(frontier, transfers, visited, len(paths) + 1)
        aggregates = F.min("reached_at").alias("reached_at"), F.min("hops").alias(
            "min_hops"
        )
        return materialize(visited.groupBy("account").agg(*aggregates))


def _index_accounts(pairs: DataFrame, edges_per_shard: int) -> DataFrame:
    is_sender = col("role") == 0
    return (
        pairs.select(
            "*", posexplode(array("nameorig", "namedest")).alias("role", "account")
        )
        .groupBy("account")
        .agg(
            F.max(~is_sender & col("flagged")).alias("is_suspect"),
            zero_if_null(F.sum(when(is_sender, col("transfers")))).alias("sent"),
            (floor(count_if(is_sender) / edges_per_shard) + 1).alias("shards"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_transition_edges(
    pairs: DataFrame, accounts: DataFrame, damping: float, restart_shards: int
) -> DataFrame:
    """Compute the `share` of each account's risk sent to each `target`. The remainder goes to the restart node."""
    targets = accounts.select("account", "node", "shards").toDF(
        "namedest", "target", "target_shards"
    )
    outgoing = join_lookup(
        pairs, accounts.withColumnRenamed("account", "nameorig"), ["nameorig"]
    )
    edges = join_lookup(outgoing, targets, ["namedest"]).withColumn(
        "share", damping * col("transfers") / col("sent")
    )
    edges_to_restart = accounts.withColumns(
        {
            "target": lit(_RESTART_NODE),
            "target_shards": lit(restart_shards),
            "share": when(col("sent") > 0, 1 - damping).otherwise(1.0),
        }
    )
    columns = ["node", "shards", "is_suspect", "target", "target_shards", "share"]
    return edges.select(*columns).union(edges_to_restart.select(*columns))


def _shard_transition_edges(
    account_edges: DataFrame, suspect_count: int, restart_shards: int
) -> DataFrame:
    """Add the restart node's outgoing edges by averaging those of the suspects, then shard each node's edges."""
    edges_from_restart = (
        account_edges.filter("is_suspect")
        .groupBy("target", "target_shards")
        .agg((F.sum("share") / suspect_count).alias("share"))
        .withColumns({"node": lit(_RESTART_NODE), "shards": lit(restart_shards)})
    )
    return (
        account_edges.drop("is_suspect")
        .unionByName(edges_from_restart)
        .select(
            "node",
            pmod(xxhash64("target"), "shards").alias("shard"),
            "target",
            "target_shards",
            "share",
        )
        .repartition("node", "shard")
        .sortWithinPartitions("node", "shard")
    )


def _propagate_risk(risk: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        risk.select(
            "node", "risk", explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        )
        .join(edges, ["node", "shard"])
        .groupBy("target", "target_shards")
        .agg(F.sum(col("risk") * col("share")))
        .toDF("node", "shards", "risk")
    )


def compute_risk_pagerank(
    scores: DataFrame,
    iterations: int = RISK_STEPS,
    damping: float = DAMPING,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute personalized PageRank, restarting at the suspects (receivers of flagged transfers).

    An extra restart node holds the risk to be redistributed to the suspects, so each iteration is one join and one
    sum and needs no global total from the previous one. The edges are partitioned once, with those of high-degree
    senders split into shards, and only the risk scores are shuffled after that.
    """
    spark = scores.sparkSession
    with ScratchSpace(spark) as scratch:
        pairs = scratch.save(
            filter_inter_account_transfers(scores)
            .groupBy("nameorig", "namedest")
            .agg(count("*").alias("transfers"), F.max(is_flagged()).alias("flagged"))
        )
        accounts = materialize(_index_accounts(pairs, edges_per_shard))
        account_count, suspect_count = accounts.select(
            count("*"), count_if("is_suspect")
        ).first()
        if not suspect_count:
            return accounts.select("account", "is_suspect", lit(0.0).alias("risk"))

        restart_shards = math.ceil(account_count / edges_per_shard)
        account_edges = scratch.save(
            _build_transition_edges(pairs, accounts, damping, restart_shards)
        )
        risk = spark.range(_RESTART_NODE, _RESTART_NODE + 1, numPartitions=1).select(
            col("id").alias("node"),
            lit(restart_shards).cast("long").alias("shards"),
            lit(1.0).alias("risk"),
        )
        with cached(
            _shard_transition_edges(account_edges, suspect_count, restart_shards)
        ) as edges:
            edges.count()
            for iteration in range(iterations):
                if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                    risk = scratch.save(risk)
                risk = _propagate_risk(risk, edges)
            risk = materialize(risk)
    restart_risk = risk.filter(col("node") == _RESTART_NODE).select("risk").scalar()
    restart_share = when(col("is_suspect"), restart_risk / suspect_count)
    return accounts.join(risk, "node", "left").select(
        "account",
        "is_suspect",
        (zero_if_null("risk") + zero_if_null(restart_share)).alias("risk"),
    )
