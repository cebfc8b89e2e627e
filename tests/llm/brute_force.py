"""Plain versions of the operators, and small texts with odd rows to compare them on."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated, very long, and with unusual characters."""
    draw = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "épée", "中文", "x#y", "a|b", "7", "omega."]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [line(30), line(28), line(9), line(60)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", "\n\n", "A a A a A a A a A a A a", None, ""]
    texts += [line(draw.randint(1, 40)) for _ in range(15)]
    texts += ["\n".join([line(12), shared[0], shared[1], line(5)]) for _ in range(4)]
    texts += ["\n".join([shared[3], line(8), "", shared[0], shared[1].upper(), shared[2]]) for _ in range(3)]
    texts += ["\n".join([shared[2], shared[2], line(20)]), "\n".join([shared[3]] * 4), texts[12], texts[12]]
    texts.append("\n".join(line(draw.randint(1, 30)) for _ in range(300)))
    return texts


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    places: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def passages(text: str | None, items: dict[str, str | None], window: int = 10) -> tuple[int, set[int], list[str]]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = pattern.findall(_lower(text or ""))
    hit, found = set(), set()
    for item, own in items.items():
        own = pattern.findall(_lower(own or ""))
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start : start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(words), hit, sorted(found)


def fingerprint(text: str | None, width: int = 3) -> int:
    words = WORDS.findall(_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def without_repeats(texts: list[str | None], least_words: int = 50) -> list[set[int]]:
    """Line numbers of each text in a run with enough words that occurs earlier, by comparing all pairs."""
    lines = [[(n, " ".join(x.lower().split())) for n, x in enumerate((t or "").split("\n")) if x.strip()] for t in texts]
    deleted: list[set[int]] = [set() for _ in texts]
    for b, later in enumerate(lines):
        for a in range(b + 1):
            for j in range(len(later)):
                for i in range(len(lines[a]) if a < b else j):
                    n = 0
                    while i + n < len(lines[a]) and j + n < len(later) and lines[a][i + n][1] == later[j + n][1]:
                        n += 1
                    if sum(len(x.split()) for _, x in later[j : j + n]) >= least_words:
                        deleted[b] |= {at for at, _ in later[j : j + n]}
    return deleted


def collocations(
    rows: list[tuple[str | None, str | None]], least: int = 100, most_words: int = 5, absorbed_percent: int = 100, per_language: int = 2000
) -> list[tuple]:
    times: dict[str, Counter] = {}
    for text, lang in rows:
        own = times.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, own in times.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = lambda p: {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        absorbed = {q for p, a in frequent.items() for q in inside(p) if 100 * a >= absorbed_percent * own[q]}
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, own[()], -score))
    return found


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return [
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    ]
