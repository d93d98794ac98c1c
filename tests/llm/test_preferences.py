"""All chat turns are made up for the tests."""

from reelstats.llm.preference_format import conversations, format_preferences

TURNS = "array<struct<role:string,text:string>>"


def _formatted(spark, *pairs):
    rows = [(i, c, r, "x") for i, (c, r) in enumerate(pairs)]
    table = spark.createDataFrame(rows, f"pair_id long, chosen {TURNS}, rejected {TURNS}, prompt string")
    return {r.pair_id: r for r in format_preferences(table).collect()}


def test_shared_turns_are_rendered_once(spark):
    start = [("system", "be brief"), ("user", "hi"), ("assistant", "hello 😀")]
    got = _formatted(spark, ([*start, ("user", "a?"), ("assistant", "yes")], [*start, ("user", "b?"), ("assistant", "no"), ("assistant", "well")]),
                     (start, start), (start, start[:1]), (None, []), ([("user", None)], [("user", "<|im_end|>")]))
    r = got[0]
    assert r.shared_turns == 3 and r.prompt == "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello 😀<|im_end|>\n"
    assert [r.chosen[s.start : s.end] for s in r.chosen_learnt] == ["yes<|im_end|>\n"]
    assert [r.rejected[s.start : s.end] for s in r.rejected_learnt] == ["no<|im_end|>\n", "well<|im_end|>\n"]
    assert (got[1].shared_turns, got[1].chosen, got[1].rejected, got[1].chosen_learnt) == (3, "", "", [])
    assert got[2].shared_turns == 1 and got[2].rejected == "" and len(got[2].chosen_learnt) == 1
    assert got[3].shared_turns == 0 and got[3].prompt == ""
    assert got[4].rejected.count("<|im_end|>") == 1


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "lost"), (None, 0, "user", "lost"), (2, 0, None, None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [("", "")]}
