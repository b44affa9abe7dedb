"""An upload folder of mixed formats, depths and broken files."""

import os

from tessera.plans import imports, store


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as out:
        out.write(text)


def test_folder_without_features(spark, scratch):
    write(f"{scratch}/up/a/readme.txt", "nothing")
    assert imports.import_folder(spark, f"{scratch}/up", f"{scratch}/store").collect() == []
