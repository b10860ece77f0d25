"""Rendered preference pairs against a plain loop. The turns are made up for the test."""

from chatlake.llm.preferences import format_preferences

TURNS = "array<struct<role:string,text:string>>"


def render(turns):
    return "".join(f"<|{r or 'unknown'}|>\n{t or ''}<|end|>\n" for r, t in turns)


def test_prompt_is_the_common_prefix(spark):
    base = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]
    rows = [
        (1, [*base, ("user", "A?"), ("assistant", "yes")], [*base, ("user", "A?"), ("assistant", "no"), ("user", "why")]),
        (2, base, base), (3, base, base[:1]), (4, None, base), (5, [], None), (6, [("user", "x")], [("assistant", "x")]),
        (7, [(None, None), ("assistant", None)], [(None, None), ("assistant", "")]), (7, base, None),
    ]
    found = format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {TURNS}, rejected {TURNS}")).collect()
    assert len(found) == len(rows)
    for (i, good, bad), r in zip(rows, found):
        good, bad = good or [], bad or []
        n = next((k for k, (a, b) in enumerate(zip(good, bad)) if a != b), min(len(good), len(bad)))
        assert (r.pair_id, r.shared_turns, r.prompt) == (i, n, render(good[:n]))
        for turns, segments in ((good[n:], r.chosen), (bad[n:], r.rejected)):
            assert "".join(s.text for s in segments) == render(turns)
            assert [s.text for s in segments if s.train] == [f"{t or ''}<|end|>\n" for role, t in turns if role == "assistant"]
