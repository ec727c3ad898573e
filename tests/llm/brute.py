"""Plain single-process versions of the corpus operators, for comparison."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def simhash(text, shingle=3):
    words = split_words(ascii_lower(text))
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42)
              for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_components(docs, max_bits=3):
    """{doc_id: (fingerprint, smallest reachable id)} for distinct ids."""
    prints = {d: simhash(t) for d, t in docs}
    parent = {d: d for d in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(prints)
    values = np.array([prints[d] for d in ids], np.uint64)
    for i, d in enumerate(ids):
        bits = np.bitwise_count(values[i + 1:] ^ values[i])
        for j in np.flatnonzero(bits <= max_bits):
            low, high = sorted((find(d), find(ids[i + 1 + j])))
            parent[high] = low
    return {d: (prints[d], find(d)) for d in ids}


def without_repeats(docs, window=20):
    """{doc_id: (words, removed, kept text)} for distinct ids."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = split_words(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out[doc] = (len(words), sum(gone),
                    " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return out


def top_k(rows, query_ids, k):
    """[(query, rank, id, score)] over {id: weights}."""
    out = []
    for q in query_ids:
        scores = sorted((-sum(a * b for a, b in zip(rows[q], w, strict=False)), v)
                        for v, w in rows.items() if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return out


def judge(url, rules, default="allow"):
    """(host, path, rule, verdict) of one URL."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = ascii_lower(host)
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, verdict, rule = max(fitting, default=(0, 0, default, None))
    return host, path, rule, verdict


def phrase_places(text, phrases):
    """Word count and sorted (place, label) of every phrase."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    found = defaultdict(list)
    for phrase, label in phrases.items():
        parts = phrase.split()
        found[label] += [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted((i, label) for label, places in found.items() for i in places)


def periodic_runs(words, shortest):
    """[(start, length, period)] of every stretch with a smallest period that can't be extended."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start:end + period]
            if end > start and len(part) >= max(shortest, 2 * period) and not any(
                    part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _hashed(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_proofs(digests):
    """The root of a list of leaf digests, and each leaf's [(before, after)] up to it."""
    level, proofs, at = list(digests), [[] for _ in digests], list(range(len(digests)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            proofs[leaf].append(("".join(level[run:i]), "".join(level[i + 1:run + 8])))
        at = [i // 8 for i in at]
        level = [_hashed("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], proofs


def manifest(rows):
    """{digest: (subroot, root, steps)} for rows (tree, key, digest)."""
    trees = {}
    for tree, key, digest in rows:
        trees.setdefault(tree, []).append(((key is not None, key or 0), digest))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    lower = {t: merkle_proofs([d for _, d in sorted(trees[t])]) for t in order}
    root, upper = merkle_proofs([lower[t][0] for t in order])
    return {digest: (lower[t][0], root, steps + upper[i])
            for i, t in enumerate(order)
            for (_, digest), steps in zip(sorted(trees[t]), lower[t][1], strict=True)}


def without_repeated_strings(texts, length):
    """[(bytes, removed, spans, kept)] after removal of all strings that start more than once."""
    contents = [(t or "").encode() for t in texts]
    starts = Counter(b[i:i + length] for b in contents for i in range(len(b) - length + 1))
    out = []
    for b in contents:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if starts[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return out


def fewest_sequences(lengths, capacity):
    """The least number of sequences that can hold all lengths."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for fill in {f for f in fills if f + lengths[i] <= capacity}:
            rest = list(fills)
            rest.remove(fill)
            place(i + 1, [*rest, fill + lengths[i]])
        place(i + 1, [*fills, lengths[i]])

    place(0, [])
    return best


def template_share(text, template):
    """Largest share of a template's words in one line of a text, or in a run as long as the template."""
    wanted, best = template.split(), 0
    for block in re.split(r"\n\s*\n|(?<=[.!?])\s+", text):
        words = re.findall(r"\w+", block)
        runs = [re.findall(r"\w+", line) for line in re.split(r"[\n\r]+", block)]
        runs += [words[i:i + len(wanted)] for i in range(len(words))]
        best = max([best, *(len({*run} & {*wanted}) for run in runs)])
    return best / len(wanted)
