"""Test that each pipeline stage removes only the injected records it targets."""

from collections import Counter

import corpus_pipeline
from formulary.scaling.staging import stage
from tests.llm.corpus import make_documents_df, generate_text, words
from tests.support import records


def test_each_stage_produces_expected_output(spark):
    clean = [
        {
            "doc_id": n,
            "text": generate_text(n, 120),
            "lang": "xx",
            "source": "ab"[n % 2],
        }
        for n in range(40)
    ]
    injected = [
        clean[0] | {"doc_id": 100, "text": None},
        clean[0] | {"doc_id": 101, "text": "404 - 12:30"},
        clean[1] | {"doc_id": 102, "text": clean[1]["text"].upper(), "lang": None},
        clean[2]
        | {"doc_id": 103, "text": clean[2]["text"] + " one more", "source": None},
        clean[3],
    ]
    docs = make_documents_df(spark, clean + injected)
    outputs = {}
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(step(spark, docs, "unused"))
        outputs[name] = records(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["language_id"] == Counter([*range(40), 3, 102, 103])
    assert id_counts["exact_dedup"] == Counter({*range(40), 102, 103} - {1})
    assert id_counts["near_dedup"] == Counter({*range(40), 102} - {1})
    assert (
        id_counts["mix_sources"].keys() <= id_counts["near_dedup"].keys()
        and max(id_counts["mix_sources"].values()) == 2
    )
    # 40 equal-length documents, split 5:2 between the sources.
    assert Counter(row["source"] for row in outputs["mix_sources"]) == {
        "a": 29,
        "b": 11,
    }
    assert id_counts["tokenize"] == id_counts["mix_sources"]
    assert all(
        len(row["packed_ids"]) / 4 == row["n_tokens"] > len(words(clean[0]["text"]))
        for row in outputs["tokenize"]
    )
