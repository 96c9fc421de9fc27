"""Links between accounts in blocks, for sums over all partners that are worked out again and again.

An account is in the block that its number gives, with all its links. Both blocks of a link know it, so they agree
on which values one needs from the other, and in which order: blocks exchange bare values without ids. An account
with more links than a block should hold is busy. Its links stay with its partners, whose blocks add up
its sum in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: One row per block. ``links`` has the number of different partners of each account, then for each of them
#: the place of its value among all that the block gets and how often the two are linked.
BLOCK = (
    "block int, accts array<bigint>, is_flagged binary, links binary, places binary, times binary, "
    "sent binary, n_sent binary, n_got binary"
)
#: What one block tells another; the message to itself also has its accounts' latest two values and their risk.
MESSAGE = "block int, source int, parts binary, own binary, risk array<double>, gap double, least double"
_MESSAGE = pa.schema([
    ("block", pa.int32()), ("source", pa.int32()), ("parts", pa.binary()), ("own", pa.binary()),
    ("risk", pa.list_(pa.float64())), ("gap", pa.float64()), ("least", pa.float64()),
])


def packed(values: np.ndarray) -> bytes:
    """Doubles rounded to 21 binary digits, in half their bytes and with their whole range.

    First bytes come first, then all second ones and so on, as like bytes in a row take little room."""
    upper = (np.ascontiguousarray(values, "<f8").view("<u8") + np.uint64(1 << 31)) >> np.uint64(32)
    return upper.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    upper = np.ascontiguousarray(np.frombuffer(data, "u1").reshape(4, -1).T).view("<u4").ravel()
    return (upper.astype("<u8") << np.uint64(32)).view("<f8")


@dataclass
class Blocks:
    """How accounts are dealt to ``count`` blocks; ``busy`` has the sorted numbers of busy accounts, ``busy_links`` their links."""

    count: int
    busy: np.ndarray
    busy_links: np.ndarray

    def __post_init__(self) -> None:
        self.busy_in = [np.flatnonzero(self.busy % self.count == block) for block in range(self.count)]

    def build(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The block of the rows (acct, partner, is_flagged); a row without partner only tells of the account."""
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        accts, own = np.unique(table["acct"].to_numpy(), return_inverse=True)
        flagged = np.zeros(len(accts), bool)
        flagged[own[table["is_flagged"].to_numpy()]] = True
        is_link = table["partner"].is_valid().to_numpy()
        own, partner = own[is_link], table["partner"].drop_null().to_numpy()
        is_busy = np.isin(partner, self.busy)
        # Values come by block, and in the order of their accounts within it; those of busy accounts come last.
        met = np.unique(partner[~is_busy])
        place = np.empty(len(met), int)
        place[np.argsort(met % self.count, kind="stable")] = np.arange(len(met))
        places = np.empty(len(partner), int)
        places[~is_busy] = place[np.searchsorted(met, partner[~is_busy])]
        places[is_busy] = len(met) + np.searchsorted(self.busy, partner[is_busy])
        width = len(met) + len(self.busy)
        links, times = np.unique(own * width + places, return_counts=True)
        sent = np.unique(partner[~is_busy] % self.count * len(accts) + own[~is_busy])
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([accts[0] % self.count], pa.int32()),
            "accts": pa.array([accts], pa.list_(pa.int64())),
            "is_flagged": [flagged.tobytes()],
            "links": [np.bincount(links // max(width, 1), minlength=len(accts)).astype("i4").tobytes()],
            "places": [(links % max(width, 1)).astype("i4").tobytes()],
            "times": [times.astype("i4").tobytes()],
            "sent": [(sent % len(accts)).astype("i4").tobytes()],
            "n_sent": [np.bincount(sent // len(accts), minlength=self.count).astype("i4").tobytes()],
            "n_got": [np.bincount(met % self.count, minlength=self.count).astype("i4").tobytes()],
        })

    def exchange(self, block: pa.Table, messages: pa.Table, passed_on: float, pace: float) -> pa.Table:
        """One round of a block: its accounts' risk by the partners' values, and messages with its new values.

        Without messages, values start from the flagged accounts. ``gap`` is the largest difference between an account's
        risk and its value, as a share of the value, and ``least`` the smallest value above 0.
        """
        if not block.num_rows:
            return _MESSAGE.empty_table()
        number, accts = block["block"][0].as_py(), block["accts"].combine_chunks().values.to_numpy()
        links, places, times, sent, n_sent, n_got = (
            np.frombuffer(block[c][0].as_py(), "i4") for c in ("links", "places", "times", "sent", "n_sent", "n_got")
        )
        flagged = np.frombuffer(block["is_flagged"][0].as_py(), bool)
        own, here, n_met = np.repeat(np.arange(len(accts)), links), self.busy_in[number], int(n_got.sum())
        risk = value = flagged.astype(float)
        gap, least = np.inf, 1.0
        if messages.num_rows:
            got, busy_sums, starts = np.zeros(n_met + len(self.busy)), np.zeros(len(here)), np.cumsum(n_got) - n_got
            # Sums don't depend on the order in which messages come.
            for m in messages.sort_by("source").select(["source", "parts", "own"]).to_pylist():
                source, parts = m["source"], unpacked(m["parts"])
                values, sums, busy = np.split(parts, [n_got[source], n_got[source] + len(here)])
                got[starts[source] : starts[source] + len(values)] = values
                got[n_met + self.busy_in[source]] = busy
                busy_sums += sums
                if m["own"] is not None:
                    value, before = np.split(unpacked(m["own"]), 2)
            total, n = np.bincount(own, times * got[places], len(accts)), np.bincount(own, times, len(accts))
            at = np.searchsorted(accts, self.busy[here])
            total[at], n[at] = busy_sums, self.busy_links[here]
            risk = np.where(flagged, 1.0, passed_on * total / n)
            positive = value > 0
            if np.array_equal(risk[~positive], value[~positive]):
                gap = np.max(np.abs(risk[positive] / value[positive] - 1), initial=0.0)
            least = np.min(value[positive], initial=1.0)
            following = before + pace * (risk - before)
        else:
            following = value
        to_busy = places >= n_met
        sums = np.bincount(places[to_busy] - n_met, times[to_busy] * following[own[to_busy]], len(self.busy))
        busy = following[np.searchsorted(accts, self.busy[here])]
        values = np.split(following[sent], np.cumsum(n_sent)[:-1])
        parts = [packed(np.concatenate([v, sums[there], busy])) for v, there in zip(values, self.busy_in)]
        rows = [{"block": to, "source": number, "parts": p} for to, p in enumerate(parts) if p or to == number]
        to_itself = next(r for r in rows if r["block"] == number)
        to_itself |= {"own": packed(np.concatenate([following, value])), "risk": risk, "gap": gap, "least": least}
        return pa.Table.from_pylist(rows, _MESSAGE)
