import pytest

from tests import builders
from tests.support import collect_by_key, column_by_key, make_tree
from trainyard.jobs.image_tables import archives_to_tables, load_split
from trainyard.operators.images import decode_images


def test_converts_archives_to_tables_readable_by_image_operators(spark, tmp_path):
    # The corrupt files and the path traversal entry are synthetic test data.
    image = builders.encode_png(builders.make_noise_image(2, 3))
    tar_members = [
        ("./train/b/.1.PNG", image),
        ("train/b/notes.txt", b"x"),
        ("../train/b/2.png", image),
    ]
    zip_members = [
        ("train/b/.1.PNG", b""),
        ("val/a/deep/3.jpg", image),
        ("test/c/4.png", image),
    ]
    files = {
        "one": builders.make_tar(tar_members, "w:gz"),
        "two": builders.make_zip(zip_members),
        "cut": b"PK\3\4",
    }
    archives = make_tree(tmp_path / "archives", files)
    dest = tmp_path / "tables"
    rejected_df = archives_to_tables(spark, archives, dest)
    assert column_by_key(rejected_df, "archive_name", "outcome") == {
        "one": "rejected",
        "cut": "unreadable",
    }

    train_rows = collect_by_key(
        load_split(spark, dest, "train"), "archive_name", "member", "label", "content"
    )
    assert train_rows.keys() == {
        ("one", "train/b/.1.PNG", 1, image),
        ("two", "train/b/.1.PNG", 1, b""),
    }
    val_df = decode_images(load_split(spark, dest, "val"))
    assert val_df.select("rel_path", "label", "width").collect() == [
        ("two/val/a/deep/3.jpg", 0, 3)
    ]
    with pytest.raises(FileExistsError):
        archives_to_tables(spark, archives, dest)
