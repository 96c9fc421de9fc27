"""Risk that spreads from flagged accounts along transfers."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.operators.link_blocks import BLOCK, MESSAGE, Blocks
from riskledger.operators.numbering import numbered_pairs

#: An account that is not flagged takes over this share of its partners' mean risk.
PASSED_ON = 0.5
#: Largest error of a risk, as a share of it.
MAX_ERROR = 0.01
#: Ends of links in one block, on average; one task holds them in memory.
BLOCK_LINKS = 1_000_000
#: Rounds after which the values are stored. A lost executor then costs few rounds, and plans stay short, as planning
#: takes ever longer with each round.
STORED_EVERY = 5


def _round(blocks: Blocks, pace: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def step(block: pa.Table, messages: pa.Table) -> pa.Table:
        return blocks.exchange(block, messages, PASSED_ON, pace)

    return step


def spread_risk(links: DataFrame, flagged: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Risk of every account with a link.

    ``links`` has one row (a, b) for each transfer; direction doesn't matter, repeated rows count each time,
    and links of an account with itself are skipped. ``flagged`` lists distinct accounts as acct; their risk
    is 1. Any other account has half the mean risk over all its links, and 0 if no chain of links leads to a
    flagged account. Returns acct, is_flagged, links and risk, which is at most 1% off.

    Every round works out all risks anew from the partners' values. The next values go beyond them, by the
    Chebyshev method, which takes about half the rounds. It ends when risks and values hardly differ.
    """
    both = links.where("a != b").selectExpr("inline(array(struct(a acct, b partner), struct(b acct, a partner)))")
    ends, ids = numbered_pairs(both, F.count(F.lit(1)).alias("links"))
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = math.ceil((ids.agg(F.sum("links")).first()[0] or 1) / block_links)
    # Fewer accounts than blocks can have so many links.
    busy = sorted(ids.where(F.col("links") > block_links).select("number", "links").collect())
    blocks = Blocks(n_blocks, *np.array(busy, "i8").reshape(-1, 2).T)
    is_busy = [F.col(c).isin([r["number"] for r in busy]) for c in ("acct", "partner")]
    marked = ids.join(flagged.withColumn("is_flagged", F.lit(True)), "acct", "left").withColumn("acct", F.col("number"))
    marked = marked.where(F.col("is_flagged") | is_busy[0])
    rows = ends.where(~is_busy[0] | is_busy[1]).select("acct", "partner", F.lit(False).alias("is_flagged")).union(
        marked.select("acct", F.lit(None).cast("long"), F.coalesce("is_flagged", F.lit(False)))
    )
    dealt = rows.repartitionById(n_blocks, F.pmod("acct", F.lit(n_blocks)).cast("int")).mapInArrow(blocks.build, BLOCK)
    # Stays in place from round to round.
    held = dealt.repartition(tasks, "block").sortWithinPartitions("block").persist()
    sent, pace = links.sparkSession.createDataFrame([], MESSAGE), 1.0
    for n in count():
        pair = held.groupBy("block").cogroup(sent.select("block", "source", "parts", "own").groupBy("block"))
        following = pair.applyInArrow(_round(blocks, pace), MESSAGE)
        following = following.checkpoint() if n % STORED_EVERY == STORED_EVERY - 1 else following.persist()
        state = following.agg(F.max("gap").alias("gap"), F.min("least").alias("least")).first()
        sent.unpersist()
        sent = following
        # What a difference adds to the risk of others halves with every step, and is never more than its share
        # of their own: it counts in full for as many steps as the smallest value takes to reach from 1.
        if state["gap"] is None or state["gap"] * (3 - math.log2(state["least"])) <= MAX_ERROR:
            break
        if n:
            pace = 1 / (1 - PASSED_ON**2 * (pace / 4 if n > 1 else 1 / 2))
    found = held.join(sent.where("block = source"), "block").selectExpr("inline(arrays_zip(accts, risk))")
    found = found.toDF("number", "risk").checkpoint()
    held.unpersist()
    sent.unpersist()
    return found.join(ids, "number").select("acct", F.when(F.col("risk") == 1, 1).otherwise(0).alias("is_flagged"), "links", "risk")
