from tokenizers import Tokenizer

from moodledger.llm.token_counts import context_totals, length_histogram
from moodledger.llm.tokens import tokenizer_file

SCHEMA = "text string, documents string"


def test_totals_match_single_documents(frame):
    texts = [None, "", "one", "one two", "One, two; three.", "été 2024", "x " * 9000, "y " * 4095, "y " * 4096, "one"]
    reference = Tokenizer.from_file(tokenizer_file())
    lengths = [len(reference.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = context_totals(length_histogram(frame([(t, "c") for t in texts], SCHEMA))).collect()
    assert sorted(r.context_limit for r in got) == sorted(set(lengths))
    for r in got:
        limit = r.context_limit
        assert r.documents == lengths.count(limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert abs(r.quantile - sum(n <= limit for n in lengths) / len(lengths)) < 1e-9
        assert r.tokens_fitting == sum(n for n in lengths if n <= limit)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.tokens_total == sum(lengths)


def test_empty_table(frame):
    assert context_totals(length_histogram(frame([], SCHEMA))).collect() == []
