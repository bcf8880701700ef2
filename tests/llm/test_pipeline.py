import corpus_pipeline
from riskloom.session import create_small_df
from riskloom.sources.scratch import materialize
from tests.llm.corpora import generate_text, with_extra_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Alphabets for two synthetic languages.
LETTERS = {"aa": "abcdefghijklm", "bb": "nopqrstuvwxyz"}


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    rows = [
        (seed, generate_text(seed, 150, letters=LETTERS[lang]), lang)
        for seed, lang in enumerate([*LETTERS] * 10)
    ]
    clean_texts = {doc_id: text for doc_id, text, _ in rows}
    repeated_passage = " ".join(rows[2][1].split()[40:100])
    rows += [(30, None, "aa"), (31, "", None), (32, "12 34", "bb")]
    rows += [(33, rows[0][1], None), (34, rows[1][1] + " nop", "bb")]
    rows += [
        (
            35,
            f"{generate_text(35, 90, letters=LETTERS['aa'])} {repeated_passage}",
            "aa",
        ),
        rows[4],
    ]
    rows += [(None, generate_text(36, 20_000, letters=LETTERS["bb"]), None)]
    docs_df = with_extra_columns(
        create_small_df(spark, [(*row, None, None) for row in rows], SCHEMA),
        "id",
        "length",
        "kept",
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(
                stage(spark, stage_outputs[-1] if stage_outputs else docs_df, "")
            )
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    identified, deduplicated, trimmed, pieces = (df.collect() for df in stage_outputs)

    assert sorted((row.doc_id for row in identified), key=str) == sorted(
        [*clean_texts, 4, 33, 34, 35, None], key=str
    )
    assert sorted((row.doc_id for row in deduplicated), key=str) == sorted(
        [*clean_texts, 35, None], key=str
    )
    texts = {row.doc_id: row.text for row in trimmed}
    assert (
        clean_texts.items() <= texts.items()
        and repeated_passage[100:-100] not in texts[35]
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    for doc_id, text in texts.items():
        assert (
            sum(piece.length for piece in pieces if piece.doc_id == doc_id)
            == len(tokenizer.encode(text)) + 1
        )


def test_empty_corpus_produces_no_pieces(spark, tokenizer_dir, output_dir):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, output_dir).collect() == []
