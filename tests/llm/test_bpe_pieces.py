"""Pieces of many texts at once against the pattern, text by text."""

import json
import random

import pyarrow as pa
import regex

from heatwise.llm import bpe


def test_pieces_equal_the_pattern():
    rng = random.Random(5)
    letters = "ab'strevmld' \n\t  12\u00e9\u6f22\u00a0\u3000!?\u00bd\U0001f600"  # made up, with many apostrophes and blanks
    texts = ["", "'", "it'", "s", *("".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(3000)), ""]
    for some in (texts, [t.encode("ascii", "ignore").decode() for t in texts], [""], []):
        pieces, bounds = bpe.split_pieces(pa.array(some, pa.string()), bpe.character_kinds())
        found = pieces.to_pylist()
        assert [found[a:b] for a, b in zip(bounds, bounds[1:])] == [regex.findall(bpe.PIECES, t) for t in some]


def test_merging_side_by_side_equals_merging_one_by_one():
    letters = list(bpe.byte_letters())
    merges = ["! \"", "!\" #", "\" #", "# #", "!\"# !\"#"]
    words = letters + [m.replace(" ", "") for m in merges]
    pairs = bpe.BytePairs(json.dumps({"model": {"vocab": {w: i for i, w in enumerate(words)}, "merges": merges}}))
    rng = random.Random(6)
    texts = ["".join(rng.choices("!\"# a", k=rng.choice([0, 3, 9, 70, 200]))) for _ in range(500)]
    assert pairs.encode_all(pa.array(texts)).to_pylist() == [list(pairs.encode(t)) for t in texts]
