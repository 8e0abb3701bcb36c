"""Notices by which files state their licence, and the full texts of common licences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib.resources import files

_GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _named(version: str) -> str:
    return version if "." in version else f"{version}.0"


def _notices() -> dict[str, tuple[str, ...]]:
    found = {
        "Apache-1.1": ("Licensed under the Apache License, Version 1.1.",),
        "Apache-2.0": (
            "Licensed under the Apache License, Version 2.0.",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
            "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
        "BSD-2-Clause": ("Released under the BSD 2-Clause License.",),
        "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
                         "Released under the BSD 3-Clause License."),
        "CC0-1.0": ("Licensed under CC0 1.0.",),
        "ISC": ("Released under the ISC License.",
                "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        "MIT": ("Released under the MIT License.",
                "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        "MPL-1.1": ('The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
                    "use this file except in compliance with the License.",),
        "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    }
    for version in ("1.1", "1.2", "1.3"):
        found[f"GFDL-{version}"] = (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation",)
    for short, (kind, versions) in _GNU.items():
        for version in versions:
            title = f"GNU {kind} Public License"
            found[f"{short}-{_named(version)}"] = (
                f"This work is licensed under the {title}, version {version}.",
                f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software "
                f"Foundation, either version {version} of the License, or (at your option) any later version.",
                f"you can redistribute it and/or modify it under the terms of the {title} version {version} as published by "
                "the Free Software Foundation.")
    for short, title in _CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{version}"] = (
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {title} {version} International License.")
        found[f"CC-{short}-4.0"] += (
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
            f"of this Creative Commons {title} 4.0 International Public License",)
    return found


NOTICES: Mapping[str, Sequence[str]] = _notices()


def license_texts() -> dict[str, str]:
    """The full texts by licence name."""
    folder = files(__package__).joinpath("license_texts")
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # These two differ from their relatives by the name and a section, and by the third condition.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    bsd = texts["BSD-3-Clause"]
    texts["BSD-2-Clause"] = bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):]
    return texts
