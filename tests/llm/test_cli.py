"""End-to-end tests for the corpus CLI commands, with Parquet input and output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm.cli import main
from shoptrail.llm.commands import COMMANDS
from tests.llm.samples import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that writes list-valued options to Parquet and returns the output rows."""

    def to_cli_value(name: str, value: object) -> str:
        if not isinstance(value, list):
            return str(value)
        pq.write_table(pa.Table.from_pylist(value), tmp_path / name)
        return str(tmp_path / name)

    def run_command(command: str, **options: object) -> list[dict]:
        output = tmp_path / command
        options |= {} if command == "archive" else {"output": output}
        flags = [
            f"--{name.replace('_', '-')}={to_cli_value(f'{command}-{name}', value)}"
            for name, value in options.items()
        ]
        main(
            [
                command,
                *flags,
                f"--conf=spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}",
            ]
        )
        return pq.read_table(output).to_pylist() if output.exists() else []

    return run_command


def make_doc_rows(*texts: str, **columns: object) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("command", COMMANDS)
def test_each_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_cleaning_commands_chain_and_preserve_extra_columns(run):
    # The password is a dummy test value.
    docs = make_doc_rows(
        generate_text(80, 1),
        generate_text(80, 1) + " more",
        generate_text(20, "item"),
        "password=made-up-here",
        source="web",
    )
    benchmark = [{"item_id": 7, "text": generate_text(20, "item")}]
    clean = run(
        "decontaminate", docs=run("deduplicate", docs=docs), benchmark=benchmark
    )
    redacted = sorted(
        run("redact", docs=clean, marker="***"), key=lambda row: row["doc_id"]
    )
    assert redacted == [docs[0], docs[3] | {"text": "***"}]
    assert run("trace-benchmark", docs=docs, benchmark=benchmark) == [
        {"item_id": "7", "n_words": 20, "doc_id": 2, "doc_start": 0, "item_start": 0}
    ]


def test_cut_repeats_respects_min_words(run):
    result = run(
        "cut-repeats",
        docs=make_doc_rows("a b c d", "e b c d f", source="web"),
        min_words=3,
    )
    assert {(row["text"], row["source"], row["n_removed"]) for row in result} == {
        ("a", "web", 3),
        ("e f", "web", 3),
    }


def test_tokens_and_archives_round_trip(run, tmp_path):
    docs = make_doc_rows("Grüße, world!")
    assert run("decode", tokens=run("encode", docs=docs)) == docs
    run(
        "archive",
        pages=[{"page_id": 1, "url": "https://example.test/", "html": "<p>é"}],
        folder=tmp_path / "warc",
    )
    assert [row["payload"] for row in run("unpack", folder=tmp_path / "warc")] == [
        "<p>é".encode()
    ]


def test_models_train_on_provided_table(run):
    good = [generate_text(40, n) + "." for n in range(20)]
    junk = [generate_text(40, n).upper().replace(" ", "!! ") for n in range(20)]
    labels = [{"doc_id": n, "quality": int(n < 20)} for n in range(0, 40, 2)]
    assert {
        row["text"]
        for row in run(
            "filter-quality", docs=make_doc_rows(*good, *junk), labels=labels
        )
    } == set(good)
    assert (
        run(
            "label-languages",
            docs=make_doc_rows("bade"),
            examples=make_doc_rows(*good, lang="xx"),
        )[0]["lang_pred"]
        == "xx"
    )
    assert (
        run("score", docs=make_doc_rows("a b c"), examples=make_doc_rows("a b"))[0][
            "n_known"
        ]
        == 3
    )


def test_group_vectors_respects_min_cosine(run):
    vectors = [
        {"vec_id": n, "embedding": vector}
        for n, vector in enumerate([[1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]])
    ]
    grouped = run("group-vectors", embeddings=vectors, min_cosine=0.7)
    assert {row["vec_id"]: row["component_id"] for row in grouped} == {0: 0, 1: 0, 2: 2}


def test_does_not_overwrite_existing_output(run, tmp_path):
    (tmp_path / "redact").write_text("mine")
    with pytest.raises(FileExistsError):
        run("redact", docs=make_doc_rows("text"))
    assert (tmp_path / "redact").read_text() == "mine"
