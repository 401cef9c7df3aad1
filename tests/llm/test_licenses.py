"""Licences of small made-up file trees."""

from rivulet.llm.licenses import license_texts, scan_licenses

PROSE = "A river runs through the old town.\nThe version of the map is under the table."


def test_own_and_inherited_licences(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/x.txt", PROSE),
        ("a/b/y.txt", PROSE + "\n// licensed under the APACHE license, version 2.0\n" + PROSE),
        ("a/b/d/COPYING.md", "This work is licensed under the GNU General Public License, version 3.\n"),
        ("a/b/d/e/z.txt", PROSE),
        ("other/w.txt", PROSE),
        ("other/v.txt", "Licensed under CC BY-NC 4.0."),
        ("aa/u.txt", "version version version under the the"),
        ("top.txt", PROSE),
        (None, PROSE), ("a/null.txt", None), ("a/empty.txt", ""), ("a/empty.txt", ""),
    ]
    got = sorted(((r.path or "", r.license, r.origin) for r in scan_licenses(
        spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, license string")).collect()))
    assert got == sorted([
        ("a/LICENSE", "MIT", "own"), ("a/b/c/x.txt", "MIT", "inherited"), ("a/b/y.txt", "Apache-2.0", "own"),
        ("a/b/d/COPYING.md", "GPL-3.0", "own"), ("a/b/d/e/z.txt", "GPL-3.0", "inherited"), ("other/w.txt", None, "none"),
        ("other/v.txt", "CC-BY-NC-4.0", "own"), ("aa/u.txt", None, "none"), ("top.txt", None, "none"), ("", None, "none"),
        ("a/null.txt", "MIT", "inherited"), ("a/empty.txt", "MIT", "inherited"), ("a/empty.txt", "MIT", "inherited")])


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licence_files_and_headers(spark):
    texts = dict(license_texts())
    holder = "Copyright (c) 2019 The Lantern Makers. All rights reserved.\n"  # made up for the test
    gpl = ("# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU General\n"
           "# Public License as published by the Free Software\n# Foundation, either version 3 of the License, or\n"
           "# (at your option) any later version.\n")
    bsd = texts["BSD-3-Clause"].replace("\n", "\n * ")
    files = {f"{name}/LICENSE": (holder + text, name) for name, text in texts.items()} | {
        f"{name}/x.py": (PROSE, name) for name in texts} | {
        "src/a.py": (f"{PROSE}\n{gpl}\n{PROSE}", "GPL-3.0"), "src/b.c": (f"/* {bsd} */\n" + PROSE * 40, "BSD-3-Clause"),
        "src/c.c": ("// SPDX-License-Identifier: MIT\n" + PROSE, "MIT"),
        "src/d.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */\n" + PROSE, "GPL-2.0"),
        "src/e.c": ("// SPDX-License-Identifier: EPL-2.0 OR MIT\r\n" + PROSE, "EPL-2.0 OR MIT"),
        "src/f.c": ("All rights reserved.\n" + PROSE, "proprietary"), "src/long.txt": (PROSE * 500, None),
        "two/LICENSE": (texts["MIT"], "MIT"), "two/LICENSE-logo": ("All rights reserved.", "proprietary"), "two/x": (PROSE, "MIT")}
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(table).collect()} == {path: name for path, (_, name) in files.items()}
