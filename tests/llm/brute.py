"""Plain Python versions of the corpus jobs, for small inputs only."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text)


def contamination(documents, items, window=13):
    """doc_id -> (words, words hit, sorted items found)."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for item, text in items:
        w = split(ascii_lower(text or ""))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[i : i + window])].add(str(item))
    sizes = {len(k) for k in windows}
    out = {}
    for doc, text in documents:
        w = split(ascii_lower(text or ""))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def shingle_set(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not w:
        return frozenset()
    return frozenset(tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1)))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_duplicates(documents, width, percent=80):
    """doc_id -> (shingles, component)."""
    sets = {doc: shingle_set(text, width) for doc, text in documents}
    holders = defaultdict(list)
    for doc, s in sets.items():
        for shingle in s:
            holders[shingle].append(doc)
    shared = defaultdict(int)
    for docs in holders.values():
        for i, a in enumerate(docs):
            for b in docs[:i]:
                shared[a, b] += 1
    links = [p for p, n in shared.items() if 100 * n >= percent * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    joined = components(sets, links)
    return {doc: (len(s), joined[doc]) for doc, s in sets.items()}


def repeated_lines(documents):
    """doc_id -> (lines, dropped, kept text)."""

    def key(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
