"""Wording of common open licences, as it stands in the files they cover."""

#: Phrases that name a licence by themselves, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
BSD_CLAUSES = (
    f"{BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. [[Redistributions in binary form must reproduce]] the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)


def creative_commons(short: str, name: str) -> list[str]:
    return [
        f"Licensed under [[CC {short} 4.0]]",
        f"This work is licensed under a Creative Commons [[{name} 4.0]] International License",
    ]


def gnu(name: str, version: str = "") -> list[str]:
    """Notices of a GNU licence: of one version, or those that name none."""
    work = f"This work is licensed under the [[GNU {name}]]"
    terms = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    publisher = "as published by the Free Software Foundation"
    if not version:
        return [work, f"{terms} [[GNU {name}]] {publisher}"]
    return [
        f"{work}, [[version {version}]]",
        f"{terms} [[GNU {name}]] {publisher}, either [[version {version}]] of the License, or (at your option) any later version",
        f"{terms} [[GNU {name} version {version}]] {publisher}",
    ]


#: Notices and permission texts by label. Words in double brackets tell a licence from its siblings:
#: a text has the licence only if it has each such run of words unbroken.
TEMPLATES = {
    "mit": ["Released under the [[MIT]] License", f"{MIT} to do so"],
    "mit-0": [f"{MIT} [[to do so. THE SOFTWARE IS PROVIDED]] \"AS IS\""],
    "apache-2": [
        "Licensed under the [[Apache License, Version 2]].0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.[[apache.org/licenses/LICENSE-2]].0",
    ],
    "cc-by": creative_commons("BY", "Attribution"),
    "cc-by-nc": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-sa": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc-sa": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "gpl": gnu("General Public License"),
    "gpl-2": gnu("General Public License", "2"),
    "gpl-3": gnu("General Public License", "3"),
    "lgpl": gnu("Lesser General Public License"),
    "lgpl-2": gnu("Library General Public License", "2"),
    "lgpl-2.1": gnu("Lesser General Public License", "2.1"),
    "lgpl-3": gnu("Lesser General Public License", "3"),
    "agpl": gnu("Affero General Public License"),
    "agpl-3": gnu("Affero General Public License", "3"),
    "bsd": [BSD],
    "bsd-2": [BSD_CLAUSES],
    "bsd-3": [
        f"{BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[[endorse or promote products derived from this software]] without specific prior written permission",
    ],
    "bsd-4": [
        f"{BSD_CLAUSES} All [[advertising materials mentioning features or use of this software]] must display the "
        "following acknowledgement: This product includes software developed by",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2]].0",
    ],
}
