"""Greedy string tiling against a plain search for the longest run that is still free."""

from __future__ import annotations

import random
import time

from eventlens.llm.decontaminate import tile


def plain_tiles(item: list[int], text: list[int], least: int) -> list[tuple[int, int, int]]:
    mine, theirs, tiles = set(), {k for k, word in enumerate(text) if word < 0}, []
    while True:
        best = (0, 0, 0)
        for here in range(len(item)):
            for there in range(len(text)):
                run = 0
                while (here + run < len(item) and there + run < len(text) and item[here + run] == text[there + run]
                       and here + run not in mine and there + run not in theirs):
                    run += 1
                best = min(best, (-run, here, there))
        run, here, there = -best[0], *best[1:]
        if run < least:
            return tiles
        tiles.append((here, there, run))
        mine.update(range(here, here + run))
        theirs.update(range(there, there + run))


def test_tiles_are_the_longest_free_runs():
    rnd = random.Random(1)
    for _ in range(400):
        words = rnd.choice([1, 2, 5, 40])
        item = [rnd.randrange(words) for _ in range(rnd.randint(1, 30))]
        text = [rnd.randrange(-1, words) for _ in range(rnd.randint(0, 40))]
        for _ in range(3):  # parts of the item in any order
            at, to = rnd.randrange(len(item)), rnd.randint(0, len(text))
            text[to:to + 10] = item[at:at + 10]
        assert tile(item, text, 3) == plain_tiles(item, text, 3)


def test_repeated_words_are_tiled_in_time():
    start = time.monotonic()
    assert sum(run for _, _, run in tile([1] * 400 + [2], [1] * 4000)) == 400
    assert time.monotonic() - start < 10
