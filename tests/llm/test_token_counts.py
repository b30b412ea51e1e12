import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from clicktrail.errors import InputError
from clicktrail.llm.queries import TOKENIZER
from clicktrail.llm.token_counts import TokenRollup, count_tokens, build_deletions
from clicktrail.llm.tokenizing import resolve_tokenizer_path
from clicktrail.sources.batches import KeyedTable
from clicktrail.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    random_text,
    with_clashing_columns,
)
from tests.support import simulate_partial_write, rows


def changes_table(spark, changes):
    return literal_table(
        spark,
        changes,
        "doc_id long, tokenizer string, n_tokens long, source string, lang string",
    )


def test_totals_match_full_recount_after_each_batch(spark, folder):
    rng = random.Random(0)
    rollup = TokenRollup(spark, folder)
    expected_state = {}
    for batch_id in range(3):
        changes = {
            (rng.randrange(30), rng.choice("ab")): (
                rng.choice([None, 0, 5, 70]),
                rng.choice([None, "web"]),
                "en",
            )
            for _ in range(40)
        }
        change_rows = [(*key, *value) for key, value in changes.items()]
        assert rollup.commit(
            batch_id,
            changes_table(
                spark, [*change_rows, *change_rows[:5], (None, "a", 9, "web", "en")]
            ),
        )

        expected_state |= changes
        n_docs, n_tokens = Counter(), Counter()
        for (_, version), (count, source, lang) in expected_state.items():
            if count is not None:
                n_docs[source, lang, version] += 1
                n_tokens[source, lang, version] += count
        assert set(rows(rollup.totals())) == {
            (*group, n_docs[group], n_tokens[group]) for group in n_docs
        }


def test_batch_is_applied_exactly_once_despite_retries_and_interruptions(
    spark, folder, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    rollup = TokenRollup(spark, folder)
    assert rows(rollup.totals()) == []
    assert rollup.commit(0, changes_table(spark, []))

    first_batch = changes_table(
        spark,
        [(1, "a", 10, "web", "en"), (1, "a", 4, "web", "en"), (2, "a", 5, "web", "de")],
    )
    simulate_partial_write(f"{folder}/deltas/batch=2")
    assert rollup.commit(2, first_batch)
    second_batch = changes_table(
        spark,
        [
            (1, "a", 7, "book", "en"),
            (2, "a", 9, "web", "de"),
            (2, "a", None, None, None),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            KeyedTable, "upsert", lambda _, batch_id, *__: batch_id == 3 and interrupt()
        )
        rollup.commit(3, second_batch)

    rollup = TokenRollup(spark, folder)
    assert rows(rollup.totals()) == [("book", "en", "a", 1, 7)]
    assert rollup.commit(4, changes_table(spark, [(1, "a", 8, "book", "en")]))
    assert not rollup.commit(2, first_batch) and not rollup.commit(3, second_batch)
    assert rows(rollup.totals()) == [("book", "en", "a", 1, 8)]
    with pytest.raises(InputError):
        rollup.commit(1, first_batch)


def test_counts_edge_case_documents_and_applies_deletions(spark, folder):
    texts = [*EDGE_CASE_TEXTS, random_text(50_000, 0), "gone soon"]
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    docs = with_clashing_columns(
        docs_table(spark, texts), "source", "lang", "n_tokens", "tokenizer", "sign"
    )
    rollup = TokenRollup(spark, folder)
    rollup.commit(0, count_tokens(docs, tokenizer_path, "v1"))
    rollup.commit(1, build_deletions(docs.filter("text = 'gone soon'"), "v1"))
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts[:-1]], add_special_tokens=False
    )
    assert rows(rollup.totals()) == [
        ("mine", "mine", "v1", len(encodings), sum(map(len, encodings)))
    ]
