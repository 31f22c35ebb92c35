"""Exact random splits of counts, for plans that deal rows out without looking at them."""

from __future__ import annotations

import math
import random


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls, drawn without putting back, are good; any size, by search outward from the mode."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    up = down = mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    p_up = p_down = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - p_up
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def deal(rng: random.Random, counts: list[int], room: list[int]) -> list[list[int]]:
    """How many items of each group go to each shard when all are shuffled; both sides add up to the same total.

    A splitting tree: the shards are halved again and again, and at each node every group's share of the left half is
    drawn from what is left of both.
    """
    if len(room) < 2:
        return [[n] for n in counts]
    half = len(room) // 2
    space, total, left = sum(room[:half]), sum(counts), []
    for n in counts:
        left.append(hypergeometric(rng, n, total - n, space))
        total, space = total - n, space - left[-1]
    right = [n - k for n, k in zip(counts, left, strict=True)]
    return [a + b for a, b in zip(deal(rng, left, room[:half]), deal(rng, right, room[half:]), strict=True)]


def even(total: int, parts: int) -> list[int]:
    """``total`` in ``parts`` numbers that differ by one at most."""
    return [total // parts + (k < total % parts) for k in range(parts)]
