"""Which referring sites lead to checkouts, over all visits before one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import sessions, traffic
from shoplens.session import materialize


def visit_channels(records: DataFrame) -> DataFrame:
    """Every visit with the site that it came from: client, visit, channel, bought.

    The channel is the referring host of the first request (null for direct visits); of
    several in the first instant the smallest by bytes, null last. bought says whether the
    visit has a request for /checkout. A client's visits are numbered in order of time.
    """
    timed = sessions.timed_requests(records, "referer")
    seconds = timed.groupBy("client", "event_time").agg(
        F.min(traffic.referer_host("referer")).alias("channel"), F.max(F.col("path") == "/checkout").alias("bought"))
    visits = sessions.visits_of(seconds, F.min_by("channel", "_t").alias("channel"), F.max("bought").alias("bought"))
    return visits.groupBy("client", F.col("_visit").alias("visit")).agg(
        F.min_by("channel", "_first").alias("channel"), F.max("bought").alias("bought"))


def journey_moves(visits: DataFrame) -> DataFrame:
    """How often journeys move from one place to the next: from, to, moves.

    ``visits`` has client, visit, channel and bought. A journey is a run of a client's visits up
    to one that buys. Places are 'start', 'bought', 'lost' and the channels, which have a
    colon in front; the null channel is ':' and any other '::' and its name.
    """
    place = F.coalesce(F.concat(F.lit("::"), F.col("channel")), F.lit(":"))
    order = Window.partitionBy("client").orderBy("visit")
    steps = visits.select("client", "visit", "bought", place.alias("place")).select(
        F.when(F.lag("bought").over(order), "start").otherwise(F.coalesce(F.lag("place").over(order), F.lit("start"))).alias("from"),
        F.col("place").alias("to"),
        F.when(F.col("bought"), "bought").when(F.lead("visit").over(order).isNull(), "lost").alias("end"))
    return steps.select("from", "to").union(steps.where("end is not null").select("to", "end")).groupBy(
        "from", "to").agg(F.count("*").alias("moves"))


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """What share of purchases is lost without each channel: place, effect.

    Journeys are a Markov chain. A purchase needs channel c if the way from the start leads
    through c: the chance to get to c at all, times the chance to buy from there. Both come
    from one inverse, how often each channel is visited on average from each other one.
    """
    table = moves.pivot_table(index="from", columns="to", values="moves", fill_value=0.0, aggfunc="sum")
    channels = [p for p in table.index if p.startswith(":")]
    share = table.div(table.sum(axis=1), axis=0).reindex(columns=[*channels, "bought"], fill_value=0.0)
    among, start = share.loc[channels], share.loc["start"]
    visits = np.linalg.inv(np.eye(len(channels)) - among[channels].to_numpy())
    buys = visits @ among["bought"].to_numpy()
    reached = (start[channels].to_numpy() @ visits) / np.diag(visits)
    whole = start[channels].to_numpy() @ buys
    return pd.DataFrame({"place": channels, "effect": reached * buys / whole if whole else 0.0})


def referer_attribution(records: DataFrame) -> DataFrame:
    """Checkouts credited to the sites that brought the visitors.

    Returns channel (a referring host, null for direct visits), visits, effect, the share of
    purchases that would be lost if the channel led nowhere, and checkouts, the journeys that
    ended with a purchase, split by effect. Visits are reduced to one row for each pair of
    channels before the chain is solved, in one task: its size is that of the list of
    referring hosts, not of the log.
    """
    visits = materialize(visit_channels(records))
    moves = materialize(journey_moves(visits))
    effects = moves.groupBy().applyInPandas(removal_effects, "place string, effect double")
    effects = effects.select(F.when(F.col("place") != ":", F.substring("place", 3, 2 ** 31 - 1)).alias("channel"), "effect")
    total = effects.agg(F.sum("effect").alias("total"))
    bought = moves.where("to = 'bought'").agg(F.coalesce(F.sum("moves"), F.lit(0)).alias("bought"))
    counts = visits.groupBy("channel").agg(F.count("*").alias("visits"))
    # Both totals are single rows.
    shared = effects.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(bought))
    return counts.alias("c").join(shared.alias("e"), F.col("c.channel").eqNullSafe(F.col("e.channel"))).select(
        "c.channel", "visits", "effect",
        F.when(F.col("total") > 0, F.col("bought") * F.col("effect") / F.col("total")).otherwise(0.0).alias("checkouts"))
