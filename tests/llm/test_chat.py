"""Role repair against every possible repair, and rendering in parts. All turns are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest

from freightlake.llm import chat


def cheapest(roles):
    """Least cost over all sequences of decisions, tried one by one."""
    best = np.inf
    for ways in product(range(12), repeat=len(roles)):
        state, cost = chat.START, 0.0
        for role, way in zip(roles, ways, strict=True):
            put, after = divmod(way, 4)  # an empty message of role put - 1 or none; after 3: merge
            if put:
                if put - 1 not in chat.FOLLOWS[state]:
                    break
                state, cost = put - 1, cost + chat.INSERT
            if after == 3:
                if put or state == chat.START:
                    break
                cost += chat.MERGE
            elif after not in chat.FOLLOWS[state]:
                break
            else:
                state = after
            cost += 0 if role == chat.ROLES[state] else chat.RELABEL if role in chat.ROLES else chat.RELABEL_UNKNOWN
        else:
            best = min(best, cost + chat.ENDING[state])
    return best


def test_repair_is_the_cheapest_of_all():
    draw = random.Random(4)
    for _ in range(60):
        roles = [draw.choice(["system", "user", "assistant", "tool", None]) for _ in range(draw.randint(0, 4))]
        assert chat.render([(r, "x") for r in roles])[1] == pytest.approx(cheapest(roles)), roles


def test_odd_rows_and_long_conversations(spark):
    rows = [(1, 0, "user", "hi", "a"), (1, 0, "user", "hi", "a"), (1, 1, "user", None, "b"), (1, None, "assistant", "<|im_end|>", "c"),
            (None, 0, None, "lost", "d"), (2, 0, "system", "only", "e")]
    rows += [(3, i, "user" if i % 2 == 0 else "assistant", str(i), "f") for i in range(2500)]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    out = {(r["conv_id"], r["part"]): r for r in chat.format_conversations(made).collect()}
    assert "".join(out[1, p]["rendered"] for p in (0, 1)) == (
        "<|im_start|>user\nhi\n<|im_end|>\n<|im_start|>assistant\n<| im_end|><|im_end|>\n")
    assert out[None, 0]["rendered"] == "<|im_start|>user\nlost<|im_end|>\n"
    assert out[2, 0]["rendered"] == "<|im_start|>system\nonly<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    whole = chat.render([(r[2], r[3]) for r in rows if r[0] == 3])
    assert "".join(out[3, p]["rendered"] for p in range(3)) == whole[0] and whole[1] == 0
    assert chat.format_conversations(made.limit(0)).count() == 0


def test_turns_without_numbers_are_cut_by_their_order(spark):
    draw = random.Random(5)
    rows = [(None, None, draw.choice(["user", "assistant", "tool"]), f"{i:05d}") for i in range(3300)] + [(8, 4, "user", f"{i:05d}") for i in range(1500)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    assert max(r["n_turns"] for r in found) <= chat.PART
    for conv in (None, 8):
        text = "".join(r["rendered"] for r in sorted((r for r in found if r["conv_id"] == conv), key=lambda r: r["part"]))
        own = sorted((r[2], r[3]) for r in rows if r[0] == conv)
        whole = chat.render(own)
        assert text == whole[0] and sum(r["cost"] for r in found if r["conv_id"] == conv) == whole[1]
