"""The folder watcher reports new files, re-reads rewritten ones and skips
unchanged ones."""

from __future__ import annotations

import os
import time

from razao.streaming.folder import report_changes, watch_and_report


def write(path, lines, mtime):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def report_text(out, name):
    with open(os.path.join(out, "reports", name), encoding="utf-8") as fh:
        return fh.read()


def test_rewrites_are_reported_again(spark, tmp_path):
    inbox, out, manifest = tmp_path / "in", tmp_path / "out", tmp_path / "manifest"
    inbox.mkdir()
    now = time.time() - 100
    write(inbox / "a b [1].dat", ["002çXçLojaçRURAL", "002çYçLoja 2çURBANA"], now)
    write(inbox / "c.dat", ["001çXçVENDEDOR 01ç100.00", "003ç10ç[1-10-10.90]çVENDEDOR 01"], now)
    write(inbox / ".part.dat", ["002çZçLojaçA"], now)
    assert report_changes(spark, str(inbox), str(out), str(manifest)) == 2
    assert sorted(os.listdir(out / "reports")) == ["a b [1].dat", "c.dat"]
    assert report_text(out, "a b [1].dat").startswith(
        "Quantidade de clientes no arquivo de entrada: 2")
    assert report_changes(spark, str(inbox), str(out), str(manifest)) == 0
    # Rewritten with new content and a newer modification time: read again in full.
    write(inbox / "a b [1].dat", ["001çXçNOVOç1.00"], now + 50)
    assert report_changes(spark, str(inbox), str(out), str(manifest)) == 1
    text = report_text(out, "a b [1].dat")
    assert "clientes no arquivo de entrada: 0" in text
    assert "vendedores no arquivo de entrada: 1" in text
    assert report_changes(spark, str(inbox), str(out), str(manifest)) == 0


def test_watch_stream_polls_until_stopped(spark, tmp_path):
    inbox, out, state = tmp_path / "in", tmp_path / "out", tmp_path / "state"
    inbox.mkdir()
    write(inbox / "x.dat", ["002çXçLojaçRURAL"], time.time() - 10)
    query = watch_and_report(spark, str(inbox), str(out), str(state), poll_interval="1 second")
    try:
        deadline = time.time() + 90
        while time.time() < deadline and not (out / "reports" / "x.dat").exists():
            time.sleep(1)
        assert (out / "reports" / "x.dat").exists()
    finally:
        query.stop()
