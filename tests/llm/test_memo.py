"""The words that workers remember: used ones stay, and the number is bounded."""

from venuetrace.llm.memo import Memo


def test_used_words_stay_and_others_go():
    memo = Memo(10)
    for start in range(0, 200, 5):
        keys = {"often", *range(start, start + 5)}
        absent = memo.missing(keys)
        assert absent == keys if start == 0 else absent == keys - {"often"}
        memo.update({key: str(key) for key in absent})
        assert all(memo[key] == str(key) for key in keys)
        assert len(memo) + len(memo.older) <= 2 * (10 + len(keys))
    assert memo.missing({0, "often"}) == {0}
    assert memo.missing(set()) == set()
