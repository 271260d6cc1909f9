"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag base-rule failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def mix_targets(
    sizes: dict, weights: dict, total_share: float, max_copies: int
) -> dict:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, budget = dict.fromkeys(sizes, 0.0), total_share * sum(sizes.values())
    uncapped = {source for source in sizes if weights[source] > 0}
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        targets |= {s: min(scale * weights[s], max_copies * sizes[s]) for s in uncapped}
        capped = {s for s in uncapped if scale * weights[s] > max_copies * sizes[s]}
        if not capped:
            break
        budget -= sum(targets[source] for source in capped)
        uncapped -= capped
    return targets


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        lower, higher = sorted(map(find_root, edge))
        parents[higher] = lower
    return {node: find_root(node) for node in parents}


def fingerprint_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    similar_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return connected_components(
        ids, ((ids[left], ids[right]) for left, right in similar_pairs)
    )


def cosine_groups(rows: list[tuple], min_cosine: float = 0.93) -> dict[int, tuple]:
    """Return the link count, component and kept flag for each (id, vector, label) row, keyed by id."""
    valid_rows = [
        (vec_id, np.array(vector, float), label)
        for vec_id, vector, label in rows
        if vector
        and None not in (label, *vector)
        and np.isfinite(vector).all()
        and any(vector)
    ]
    links = [
        (a, b)
        for (a, x, x_label), (b, y, y_label) in itertools.combinations(valid_rows, 2)
        if (x_label, len(x)) == (y_label, len(y))
        if x @ y >= min_cosine * np.sqrt((x @ x) * (y @ y))
    ]
    n_links = Counter(itertools.chain(*links))
    roots = connected_components((row[0] for row in rows), links)
    return {
        vec_id: (n_links[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    }


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_digits = [
                d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1])
            ]
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(luhn_digits) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def bpe_merge(word: str, scores: dict[str, float]) -> list[str]:
    """Repeatedly merge the highest-scoring adjacent pair, choosing the leftmost on ties."""
    parts = list(word)
    while True:
        merged_pairs = enumerate(map("".join, itertools.pairwise(parts)))
        if not (
            candidates := [
                (-scores[piece], i) for i, piece in merged_pairs if piece in scores
            ]
        ):
            return parts
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def token_groups(
    *sequences: list[tuple[int, int]]
) -> list[tuple[list[int], list[int]]]:
    """Align two sequences of (token id, byte length) by splitting at shared byte offsets."""
    tokens = [sequence[::-1] for sequence in sequences]
    offsets = [0, 0]
    groups = []
    while any(tokens):
        if offsets[0] == offsets[1]:
            groups.append(([], []))
        lagging_side = offsets[1] < offsets[0]
        token, n_bytes = tokens[lagging_side].pop()
        groups[-1][lagging_side].append(token)
        offsets[lagging_side] += n_bytes
    return groups


def hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """Mine sorted triplets from (id, vector, label) rows, using ids divisible by `every` as anchors."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and math.hypot(*vector) < 2**23
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        positives, negatives = (
            [(n, -s) for s, n, same in ranked if same == flag] for flag in (True, False)
        )
        for positive_id, pos_score in positives[:5]:
            in_range = [
                (n, score)
                for n, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (negative_id, score) in enumerate(in_range[:3], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, score)
                )
    return sorted(triplets)


def byte_probabilities(weights: dict[str, np.ndarray], text: str) -> np.ndarray:
    """Return per-byte class probabilities from a bidirectional GRU run sequentially over the full text."""
    data = text.encode()
    logits = np.tile(weights["bias"].T.astype(float), (len(data), 1))
    for direction, order in enumerate([range(len(data)), reversed(range(len(data)))]):
        recurrent = weights["recurrent"][:, direction]
        state = np.zeros(weights["input"].shape[2])
        for i in order:
            input_proj = weights["input"][:, 257 * direction + data[i]]
            hidden_proj = state @ recurrent
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[i] += weights["output"][direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def label_probabilities(
    votes: list[list[int]], prior_tpr: float, prior_tnr: float, prior_weight: float
) -> list:
    """Estimate the probability that each document is good, using row-by-row expectation-maximisation."""
    labellers = range(len(votes[0]))
    pseudo_count = prior_weight * len(votes)
    p_good, accuracy = 0.5, {
        1: [prior_tpr for _ in labellers],
        -1: [prior_tnr for _ in labellers],
    }

    def likelihood(row: list[int], label: int) -> float:
        return math.prod(
            p if vote == label else 1 - p
            for vote, p in zip(row, accuracy[label])
            if vote
        )

    for _ in range(400):
        joint = [
            (p_good * likelihood(row, 1), (1 - p_good) * likelihood(row, -1))
            for row in votes
        ]
        posteriors = [good / (good + bad) for good, bad in joint]
        p_good = (sum(posteriors) + pseudo_count / 2) / (len(votes) + pseudo_count)
        for label, prior, weights in (1, prior_tpr, posteriors), (
            -1,
            prior_tnr,
            [1 - p for p in posteriors],
        ):
            for n in labellers:
                n_correct = sum(
                    weight for weight, row in zip(weights, votes) if row[n] == label
                )
                n_votes = sum(weight for weight, row in zip(weights, votes) if row[n])
                accuracy[label][n] = (n_correct + pseudo_count * prior) / (
                    n_votes + pseudo_count
                )
    return posteriors
