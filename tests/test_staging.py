import pytest

from spendmart.sources.schemas import EXTRACT_SCHEMAS
from spendmart.sources.staging import profile_sources, stage_extracts, write_extract
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture
def stage_shippers(spark, odd_sources, tmp_path):
    """Return a function that stages CSV text as the shippers extract, with header-only extracts for other tables."""

    def stage(content: str):
        for name in EXTRACT_SCHEMAS:
            extract_dir = tmp_path / "extracts" / name
            extract_dir.mkdir(parents=True)
            header = ",".join(odd_sources.table(name).columns) + "\n"
            (extract_dir / "part.csv").write_text(
                content if name == "src_shippers" else header, "utf-8"
            )
        return stage_extracts(spark, tmp_path / "extracts", tmp_path / "staging")

    return stage


def test_csv_round_trip_preserves_types_and_values(spark, odd_sources, tmp_path):
    table_names = [*EXTRACT_SCHEMAS, "src_order_changes"]
    for name in table_names:
        write_extract(odd_sources.table(name), f"{tmp_path}/extracts/{name}")
    staged = stage_extracts(spark, tmp_path / "extracts", tmp_path / "staging")
    assert staged.names() == table_names
    for name in table_names:
        assert staged.table(name).dtypes == odd_sources.table(name).dtypes
        assert_same_rows(staged.table(name), odd_sources.table(name))
        assert staged.rejected(name).isEmpty()


def test_malformed_records_are_quarantined(stage_shippers):
    # Deliberately malformed records.
    malformed = [
        ",no id,n/a",
        "3,too short",
        "4,too,many,fields",
        "five,not a number,n/a",
    ]
    staged = stage_shippers(
        "\n".join(["id,company,business_phone", '1,"",', *malformed, '2,"a,\n🍋",007'])
        + "\n"
    )

    assert collect_by_key(staged.shippers, "id", "company", "business_phone") == {
        1: ("", None),
        2: ("a,\n🍋", "007"),
    }
    file_by_record = collect_by_key(
        staged.rejected("src_shippers"), "raw_record", "source_file"
    )
    assert sorted(file_by_record) == malformed
    assert all(
        file.endswith("src_shippers/part.csv") for file in file_by_record.values()
    )

    profile = profile_sources(staged).filter("table_name = 'src_shippers'")
    assert collect_by_key(
        profile,
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "text_length",
    ) == {
        "id": (2, 0, 2, None),
        "company": (2, 0, 2, 4),
        "business_phone": (2, 1, 1, 3),
    }


def test_extract_with_mismatched_header_raises(stage_shippers):
    with pytest.raises(Exception, match="CSV header does not conform"):
        stage_shippers("id,business_phone,company\n1,n/a,Swift\n")
