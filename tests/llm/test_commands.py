import os

import pytest

from frostdock.llm import queries
from frostdock.llm.__main__ import main
from frostdock.llm.token_files import read_token_files
from tests.llm.corpus import create_documents_df, generate_text

# The password and email address are fake test data.
ROWS = [
    (1, generate_text(1, 30), "en"),
    (2, generate_text(1, 30), "en"),
    (3, "password: hunter2 of a@example.com", "en"),
    (4, "?", "en"),
]


@pytest.fixture
def run(spark, tmp_path):
    source_path = str(tmp_path / "source")
    target_path = str(tmp_path / "target")
    create_documents_df(spark, ROWS).write.parquet(source_path)
    create_documents_df(spark, ROWS[:1], "item_id").write.parquet(
        str(tmp_path / "benchmark")
    )
    tokenizer_args = (
        f"--tokenizer {os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY} --end-id 2"
    )

    def run_command(command_line):
        name, *options = command_line.format(
            folder=tmp_path, tokenizer=tokenizer_args
        ).split()
        main([name, source_path, target_path, *options])
        return target_path

    return run_command


@pytest.mark.parametrize(
    ("line", "condition", "rows"),
    [
        ("keep-languages", "true", 3),
        ("deduplicate --similarity 0.9", "true", 3),
        ("decontaminate --benchmark {folder}/benchmark", "true", 2),
        ("redact-secrets", "text = 'password: [REDACTED] of a@example.com'", 1),
        ("redact-personal-data", "text = 'password: hunter2 of [REDACTED]'", 1),
        ("shard --by lang", "shard = 0", 4),
        ("pack {tokenizer}", "length(ids) = 4 * 4096", 1),
    ],
)
def test_command_writes_expected_output(spark, run, line, condition, rows):
    assert spark.read.parquet(run(line)).filter(condition).count() == rows


def test_compressed_documents_can_be_read_back(spark, run):
    assert read_token_files(spark, run("compress {tokenizer}")).count() == len(ROWS)
