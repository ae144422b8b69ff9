"""Plain versions of what the operators compute, one row at a time."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words"""
    text = text or ""
    w = WORD.findall(text)
    seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    hit = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def fingerprint(text, k=4):
    w = WORD.findall((text or "").translate(UPPER))
    s = [" ".join(w[i : i + k]) for i in range(len(w) - k + 1)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_secrets(text):
    """Counts of assign, access and hex, and the digest of their spans."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    said = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))
    return *(sum(f[1] == i for f in found) for i in range(3)), hashlib.sha256(said.encode()).hexdigest()


def add_one(texts, learn):
    """n_tokens, n_known, train_tokens and base score of each text."""
    tokens = [[*WORD.findall((t or "").translate(UPPER)), ""] for t in texts]
    c = Counter(w for ws, use in zip(tokens, learn) if use for w in ws)
    n, v = sum(c.values()), len(c)
    return [(len(ws), sum(w in c for w in ws), n, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in ws)) for ws in tokens]


def pitman_yor(texts, learn, sweeps=60, burn_in=20, strength=1.0, new_word=0.9):
    """log10 probabilities of texts under restaurants of one word before and a
    shared parent, with each customer taken out and seated again in turn."""
    rng = random.Random(2)
    pairs = [list(zip(["", *w], [*w, ""])) for w in (WORD.findall(t.translate(UPPER)) for t in texts)]
    customers = [p for ps, taught in zip(pairs, learn) if taught for p in ps]
    share = lambda c: min(0.95, max(0.05, c[1] / max(1, c[1] + 2 * c[2])))
    counts, followed = Counter(customers), Counter(w for _, w in set(customers))
    d, d0, words = share(Counter(counts.values())), share(Counter(followed.values())), len(followed)
    rooms = defaultdict(list)  # (restaurant, dish) to the sizes of its tables; None is the parent
    tables, seated = Counter(), Counter()

    def likely(b, w):
        own = sum(rooms[b, w]) - (d0 if b is None else d) * len(rooms[b, w])
        base = (new_word if w not in followed else (1 - new_word) / words) if b is None else likely(None, w)
        return (own + (strength + (d0 if b is None else d) * tables[b]) * base) / (strength + seated[b])

    def enter(b, w):
        disc, at = (d0 if b is None else d), rooms[b, w]
        base = (1 - new_word) / words if b is None else likely(None, w)
        pick = rng.choices(range(len(at) + 1), [*(n - disc for n in at), (strength + disc * tables[b]) * base])[0]
        seated[b] += 1
        if pick < len(at):
            at[pick] += 1
        else:
            at.append(1)
            tables[b] += 1
            if b is not None:
                enter(None, w)

    def leave(b, w):
        at = rooms[b, w]
        pick = rng.choices(range(len(at)), at)[0]
        at[pick] -= 1
        seated[b] -= 1
        if not at[pick]:
            at.pop(pick)
            tables[b] -= 1
            if b is not None:
                leave(None, w)

    for p in customers:
        enter(*p)
    mean = defaultdict(float)
    for sweep in range(sweeps):
        for p in customers:
            leave(*p)
            enter(*p)
        if sweep >= burn_in:
            for p in {p for ps in pairs for p in ps}:
                mean[p] += likely(*p) / (sweeps - burn_in)
    return [sum(math.log10(mean[p]) for p in ps) for ps in pairs]
