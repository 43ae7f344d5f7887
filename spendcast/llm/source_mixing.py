"""Interleaving sources in fixed proportions: every stretch of the result has the wanted mix.

Each source is cut into blocks of rows, and the blocks are scheduled as fair shares of one
processor (Pfair; Baruah et al., 1996): block number j of a source with share w may start at j / w
and must be done by (j + 1) / w. Taking the earliest deadline among the blocks that may start keeps
every source within less than one block of its share at any time.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.numbering import numbered


def fair_order(weights: dict[str, int]) -> dict[str, np.ndarray]:
    """The slots of each source in one period, which has as many slots as the weights' sum."""
    period = sum(weights.values())
    coming = sorted((j * period // w, -(-(j + 1) * period // w), name)
                    for name, w in weights.items() for j in range(w))
    slots: dict[str, list[int]] = {name: [] for name in weights}
    ready: list[tuple[int, str]] = []
    at = 0
    for slot in range(period):
        while at < len(coming) and coming[at][0] <= slot:
            heapq.heappush(ready, coming[at][1:])
            at += 1
        slots[heapq.heappop(ready)[1]].append(slot)
    return {name: np.array(found) for name, found in slots.items()}


@dataclass
class Phase:
    """A stretch in which the same sources have blocks left."""

    start: int
    period: int
    slots: dict[str, np.ndarray]
    first_blocks: dict[str, int]


def schedule(blocks: dict[str, int], weights: dict[str, int]) -> list[Phase]:
    """Phases that place all blocks; when a source ends, the others keep their proportions."""
    phases, start = [], 0
    done = {name: 0 for name, count in blocks.items() if count}
    while done:
        slots = fair_order({name: weights[name] for name in done})
        period = sum(len(x) for x in slots.values())
        phases.append(Phase(start, period, slots, dict(done)))
        length = 1 + min(divmod(blocks[name] - done[name] - 1, len(x))[0] * period
                         + int(x[(blocks[name] - done[name] - 1) % len(x)])
                         for name, x in slots.items())
        for name, x in slots.items():
            done[name] += length // period * len(x) + int(np.searchsorted(x, length % period))
        done = {name: count for name, count in done.items() if count < blocks[name]}
        start += length
    return phases


def slots_of(phases: list[Phase], name: str, block: np.ndarray) -> np.ndarray:
    """The slot of each block number of a source."""
    own = [phase for phase in phases if name in phase.slots]
    place = np.searchsorted([phase.first_blocks[name] for phase in own], block, side="right") - 1
    found = np.zeros(len(block), dtype=np.int64)
    for k, phase in enumerate(own):
        here, slots = place == k, phase.slots[name]
        turn, rest = np.divmod(block[here] - phase.first_blocks[name], len(slots))
        found[here] = phase.start + turn * phase.period + slots[rest]
    return found


def smoothed_weights(counts: dict[str, int], power: float = 0.5,
                     total: int = 1000) -> dict[str, int]:
    """Whole weights of about ``total`` in sum, in proportion to a power of the rows."""
    whole = sum(n ** power for n in counts.values())
    return {name: max(1, round(total * n ** power / whole)) for name, n in counts.items()}


def source_key(source: Column) -> Column:
    """The name a source has in weights: null is the empty name, others begin with an equals sign."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(documents: DataFrame, weights: dict[str | None, int] | None = None,
                block_rows: int = 16, carried: tuple[str, ...] = ()) -> DataFrame:
    """Give every row its position in a mix of all sources by target weights.

    ``weights`` has a positive whole number for each source (null as None; a source that is not
    named gets 1). Without it, weights follow the square root of a source's rows, so small sources
    come more often than their share. At any slot, each source is less than one block of
    ``block_rows`` rows away from its share of the slots since the last source ended. All rows are
    placed: when a source ends, the others go on in their proportions. The number of sources has to
    fit into the driver's memory, like the weights.

    Returns the columns doc_id, source, slot (of the row's block) and position (0, 1, 2 and so on
    over all rows), one row per row of ``documents``, and the columns named in ``carried``. Within a
    source rows come in hashed order. Null ids and repeated rows are kept; an empty table gives no
    rows. Other columns are ignored.
    """
    rows = documents.select("doc_id", "source", source_key(F.col("source")).alias("name"), *carried)
    counts = {x["name"]: x["count"] for x in rows.groupBy("name").count().collect()}
    if weights is None:
        shares = smoothed_weights(counts) if counts else {}
    else:
        named = {"" if name is None else f"={name}": w for name, w in weights.items()}
        shares = {name: named.get(name, 1) for name in counts}
    phases = schedule({name: -(-n // block_rows) for name, n in counts.items()}, shares)
    # Only the last block of a source may be short; rows after it move up.
    last = {name: int(slots_of(phases, name, np.array([(n - 1) // block_rows]))[0])
            for name, n in counts.items()}
    ends = sorted((last[name], -n % block_rows) for name, n in counts.items())
    end_slots = np.array([slot for slot, _ in ends])
    short = np.concatenate([[0], np.cumsum([rows for _, rows in ends])]).astype(np.int64)

    def place(names: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        slots = np.zeros(len(names), dtype=np.int64)
        for name, here in names.groupby(names).indices.items():
            slots[here] = slots_of(phases, name, numbers.to_numpy()[here] // block_rows)
        moved = short[np.searchsorted(end_slots, slots)]
        return pd.DataFrame({"slot": slots,
                             "position": slots * block_rows + numbers % block_rows - moved})

    placed = F.pandas_udf(place, "slot long, position long")("name", "number")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    return numbered(rows, "name", order, "number") \
        .select("doc_id", "source", placed.alias("placed"), *carried) \
        .select("doc_id", "source", "placed.*", *carried)
