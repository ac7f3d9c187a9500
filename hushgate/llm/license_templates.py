"""Licence detection templates: the names, standard notices and grants of well-known public licences.

Templates use SPDX markup, except that variables take word-count bounds instead of a regular expression.
"""

# (label, licence name) pairs.
LICENSE_NAMES = [
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
]

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License
    as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>> version {version}
    <<beginOptional>>of the License<<endOptional>>
    <<beginOptional>>, or <<beginOptional>>(at your option)<<endOptional>> any later version<<endOptional>>"""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    <<var;name=bullet;min=0;max=1>> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <<var;name=bullet;min=0;max=1>> Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {third_clause}
    THIS SOFTWARE IS PROVIDED <<beginOptional>>BY <<var;name=holder>><<endOptional>> "AS IS" """

_BSD_THIRD_CLAUSE = """<<var;name=bullet;min=0;max=1>> Neither the name of <<var;name=holder>> nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior written
    permission."""

# (label, template) pairs. A label may have multiple templates.
LICENSE_NOTICES = [
    ("agpl-3.0", _GNU_GRANT.format(name="Affero General Public", version="3")),
    (
        "all-rights-reserved",
        "<<beginOptional>>Copyright <<var;name=holder>><<endOptional>> All rights reserved.",
    ),
    (
        "apache-2.0",
        """<<beginOptional>>Licensed<<endOptional>> under the Apache License, <<beginOptional>>Version<<endOptional>>
        2.0 <<beginOptional>>(the "License"); you may not use this <<var;name=work;max=3>> except in compliance with
        the License.<<endOptional>>""",
    ),
    ("bsd-2-clause", _BSD_GRANT.format(third_clause="")),
    ("bsd-3-clause", _BSD_GRANT.format(third_clause=_BSD_THIRD_CLAUSE)),
    (
        "cc-by-4.0",
        "<<beginOptional>>Licensed<<endOptional>> under <<var;name=article;min=0;max=1>> CC BY 4.0",
    ),
    (
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 <<beginOptional>>International<<endOptional>>",
    ),
    (
        "cc-by-nc-4.0",
        "<<beginOptional>>Licensed<<endOptional>> under <<var;name=article;min=0;max=1>> CC BY-NC 4.0",
    ),
    (
        "cc-by-nc-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 <<beginOptional>>International<<endOptional>>",
    ),
    (
        "cc-by-sa-4.0",
        "<<beginOptional>>Licensed<<endOptional>> under <<var;name=article;min=0;max=1>> CC BY-SA 4.0",
    ),
    (
        "cc-by-sa-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 <<beginOptional>>International<<endOptional>>",
    ),
    ("gpl-2.0", _GNU_GRANT.format(name="General Public", version="2")),
    (
        "gpl-2.0",
        "under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License, version 2",
    ),
    ("gpl-3.0", _GNU_GRANT.format(name="General Public", version="3")),
    (
        "gpl-3.0",
        "under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License, version 3",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("lgpl-2.1", _GNU_GRANT.format(name="Lesser General Public", version="2.1")),
    ("lgpl-3.0", _GNU_GRANT.format(name="Lesser General Public", version="3")),
    ("mit", "under <<beginOptional>>the terms of<<endOptional>> the MIT License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=work>>, to deal in
        the <<var;name=work;max=2>> without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the <<var;name=work;max=2>>, and to permit persons
        to whom the <<var;name=work;max=3>> furnished to do so, subject to the following conditions""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        <<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one<<endOptional>>""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]
