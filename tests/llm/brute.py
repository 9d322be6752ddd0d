"""Plain Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

BLANK = " \t\n\x0b\x0c\r"


def split(text: str | None) -> list[str]:
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def simhash(text: str | None, k: int = 4) -> int:
    w = split(lower(text or ""))
    shingles = [" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def near_duplicates(docs: list[tuple[int, str | None]], bits: int = 4) -> set[tuple]:
    prints = {d: simhash(t) for d, t in docs}
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(d, f"{prints[d]:016x}", find(d)) for d in ids}


def repeated_passages(docs: list[tuple[int, str | None]], n: int = 13) -> set[tuple]:
    first: dict[tuple, int] = {}
    for d, t in docs:
        w = split(t)
        for i in range(len(w) - n + 1):
            key = tuple(w[i : i + n])
            first[key] = min(first.get(key, d), d)
    out = set()
    for d, t in docs:
        w = split(t)
        gone = {j for i in range(len(w) - n + 1) if first[tuple(w[i : i + n])] < d for j in range(i, i + n)}
        out.add((d, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return out


def contamination(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], n: int = 10) -> set[tuple]:
    tokens = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = tokens(text)
        size = min(n, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    sizes = {len(k) for k in windows}
    out = set()
    for d, t in docs:
        w = tokens(t)
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out.add((d, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def quality_counts(docs: list[tuple[int, str | None]]) -> set[tuple]:
    out = set()
    for d, t in docs:
        w = split(t)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        times = Counter(windows)
        repeated = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 8)}
        lines = [x for x in (t or "").split("\n") if x.strip(BLANK)]
        symbols = sum(c in "#*$%&|<>" for c in t or "")
        out.add((d, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), len(w) < 20 or 100 * len(repeated) > 30 * len(w)))
    return out
