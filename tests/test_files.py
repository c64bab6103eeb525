"""Reading bronze note files from a folder, with their lineage names."""

import os
import tempfile

from tradelake.plans.notes import folder_to_silver
from tradelake.sources import files
from tradelake.sources.files import read_note_files

# Made-up note files below a folder; names with marks that readers may skip or decode.
TEXTS = {
    "/NotaNegociacao-1-A.txt": "Data pregão\n05/03/2024\nRICO\n",
    "/2024/NotaNegociacao-1-B (1).txt": "line one\r\nline two",
    "/2024/03/NotaNegociacao-1-C+D%20é.txt": "x",
    "/2024/03/_x.txt": "hidden to some readers",
    "/2024/03/.x.txt": "and so is this",
    "/_late/.txt": "",
    "/ignored.TXT": "not a lower-case text file",
    "/2024/note.txt.part": "not finished",
}


def folder_of(texts):
    folder = tempfile.mkdtemp(prefix="notes +%41-")
    for name, text in texts.items():
        os.makedirs(os.path.dirname(folder + name), exist_ok=True)
        with open(folder + name, "wb") as file:
            file.write(text.encode())
    return folder


def test_whole_files_and_their_names(spark, monkeypatch):
    for most in (2, 2_000):
        monkeypatch.setattr(files, "TASK_FILES", most)
        rows = {r.file_path: (r.source_file, r.text) for r in read_note_files(spark, folder_of(TEXTS)).collect()}
        assert rows == {k: (os.path.basename(k), v) for k, v in TEXTS.items() if k.endswith(".txt")}
    assert read_note_files(spark, folder_of({})).count() == 0


def test_silver_of_a_folder(spark):
    note = "Data pregão\n05/03/2024\nRICO\nVISTA\nACME\n2\n10,00\n20,00\nD\n"
    rows = folder_to_silver(spark, folder_of({"/a/_n.txt": note, "/b/_n.txt": note, "/.n.txt": note, "/empty.txt": ""})).collect()
    assert sorted((r.file_path, r.source_file, r.quantity) for r in rows) == [("/.n.txt", ".n.txt", 2), ("/a/_n.txt", "_n.txt", 2), ("/b/_n.txt", "_n.txt", 2)]
