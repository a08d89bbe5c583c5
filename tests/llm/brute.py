"""Plain versions of the operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower(text))


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(digits[::-1])]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def personal_data(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, good in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ):
        out += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if good(m)]
    return out


def contamination(docs, items, size=13):
    listed = {i: words(t) for i, t in items}
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        places = defaultdict(list)
        for n in {min(size, len(w)) for w in listed.values()}:
            for i in range(len(own) - n + 1):
                places[tuple(own[i:i + n])].append(i)
        for item, w in listed.items():
            n = min(size, len(w))
            for i in range(len(w) - n + 1) if w else ():
                for at in places.get(tuple(w[i:i + n]), ()):
                    hit.update(range(at, at + n))
                    found.add(str(item))
        out[doc] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own))
    return out


def passages(docs, span=50):
    first = {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - span + 1):
            key = data[i:i + span]
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - span + 1):
            if first[data[i:i + span]] < doc:
                gone[i:i + span] = True
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (len(data), int(gone.sum()), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def simhash(text, size=3):
    own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    grams = [" ".join(own[i:i + size]) for i in range(len(own) - size + 1)] or ([" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, distance=2):
    """prints: id to fingerprint; gives id to the smallest id reachable."""
    value, label = np.array(list(prints.values()), np.uint64), np.array(list(prints))
    near = [np.flatnonzero(np.bitwise_count(value ^ v) <= distance) for v in value]
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return dict(zip(prints, label.tolist()))
        label = new


def nearest(rows, queries, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for q in queries:
        gap = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, gap)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(gap[i])) for i in order]
    return out


PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def licenses(text):
    own, found = words(text), []
    for label, phrase in PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(own) - len(p) + 1) if own[i:i + len(p)] == p]
    starts = [i for i, _ in found]
    return len(own), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def manifest(rows, group=1, width=16):
    """doc_id -> (leaf, subroot, root, proof, folded root, verified); ``rows`` are whole documents."""
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    def climb(level):
        """The top node, and for each leaf its siblings at each hash, as (before, after)."""
        paths, own = [[] for _ in level], list(range(len(level)))
        while len(level) > 1:
            for i, at in enumerate(own):
                start = at - at % width
                paths[i].append(("".join(level[start:at]), "".join(level[at + 1:start + width])))
            level = [sha("".join(level[i:i + width])) for i in range(0, len(level), width)]
            own = [at // width for at in own]
        return level[0], paths

    trees = defaultdict(list)
    for row in rows:
        trees[row[group]].append(row)
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    tops, inner = {}, {}
    for g in names:
        trees[g].sort(key=lambda r: r[0])
        tops[g], inner[g] = climb([leaf(r) for r in trees[g]])
    root, outer = climb([tops[g] for g in names])
    out = {}
    for g, above in zip(names, outer):
        for row, path in zip(trees[g], inner[g]):
            path = path + above
            read = row if zlib.crc32(str(row[0]).encode()) % 5 else (*row[:-1], None if row[-1] is None else lower(row[-1]))
            now = leaf(read)
            for before, after in path:
                now = sha(before + now + after)
            out[row[0]] = (leaf(row), tops[g], root, sha("".join(a + b for a, b in path)), now, now == root)
    return out


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(own) - 7):
        places[tuple(own[i:i + 8])].append(i)
    hit = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


def hard_negatives(rows, anchors, percent=80):
    """(anchor, positive, rank, negative, positive score, negative score) for (id, label, whole-number vector) rows."""
    vectors = np.array([v for _, _, v in rows], np.int64)
    ids, labels = np.array([i for i, *_ in rows]), np.array([c for _, c, _ in rows])
    out = []
    for i, label, vector in rows:
        if i not in anchors:
            continue
        scores = vectors @ np.array(vector, np.int64)
        order = np.lexsort((ids, -scores))
        positives = [j for j in order if labels[j] == label and ids[j] != i][:5]
        for p in positives:
            top = int(scores[p])
            good = [j for j in order if labels[j] != label and percent * top <= 100 * int(scores[j]) <= 100 * top][:5]
            out += [(i, int(ids[p]), k, int(ids[j]), top, int(scores[j])) for k, j in enumerate(good, 1)]
    return out


def similar_licenses(text, templates, threshold=0.8):
    """Labels of templates that share enough words with a block of the text, comparing every block."""
    own, labels = words(text), set()
    for label, telling, wanted in templates:
        wanted = words(wanted)
        step = -(-len(wanted) // 2)
        for at in range(0, len(own), step):
            block = own[at:at + 4 * step]
            joined = f" {' '.join(block)} "
            if len(set(block) & set(wanted)) >= threshold * len(set(wanted)) - 1e-9 and all(f" {t} " in joined for t in telling):
                labels.add(label)
    return sorted(labels)
