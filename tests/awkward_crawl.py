"""A small crawl dataset of edge cases. All rows, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime, timedelta

from tests.builders import (
    CAPTURED_AT,
    REQUEST_CONTENT_TYPE,
    capture,
    gzip_members,
    make_http_block,
    make_image_record,
    make_page_record,
    make_raw_record,
    make_warc_record,
    write_dataset,
)

STAR_SEPARATOR = "*_*_*_*_*_*_*_*_"
START = datetime(2017, 1, 9, 3, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND, MINUTE, HOUR, DAY = (
    timedelta(seconds=seconds) for seconds in (1, 60, 3600, 86400)
)

URIS = [
    *"http: http:// http:/a http:a?b HTTP://U:p@A.example:80/a?b#c http://a.example? http://a.example#f?x".split(),
    *"http://a@b@c.example/ http://a.example:/ http://a.example:8x/ http://a.example:80:80/ http://:80/".split(),
    *"http://[::1]:80/x http://[::1 http://[::1]x/ http://a.example/a@b:c http://a.example?u@v:w".split(),
    *"http://a.example/x::y?z:: http://a.example/end: http://ÕUN.example/ä http://a.example:٣/".split(),
    *"mailto:a@b.example?s file:///tmp/a ftp://f.example httpx://a.example urn:x:5 dns:a.example a+b.c-d:".split(),
    *"<http://a.example/> /relative 1a:b http://a.example/$1\\2 http://a.example/a|b http://😀.example/😀".split(),
    *(
        "",
        None,
        " http://a.example/",
        "http://a.example/a b",
        "http://a.example/\n",
        "http://a.example/\x7f",
    ),
    *(
        "http://a.example/\N{LINE SEPARATOR}?\x85",
        f"http://a.example/{STAR_SEPARATOR}",
        "urn:*_*_",
    ),
]

DATES = [
    *(
        f"Tue, 15 Nov 2016 20:12:31 {zone}"
        for zone in "+0200 -0330 GMT+02:00 gmt-23:59 eest PST BST +2400".split()
    ),
    *(
        f"Tue, 15 Nov 2016 20:12:31 {zone}"
        for zone in "+0260 +02:00 GMT+0200 GMTX GMT+2 XYZ UTC+02:00 GMT;".split()
    ),
    "Monday,  5 november  2016 8:2:1  GMT and more",
    "Tue, 31 Nov 2016 99:99:99 GMT",
    "Tue, 00 Jan 2016 00:00:00 GMT",
    "Sun, 02 Oct 2016 00:00:00 GMT",
    "Sun, 02 Oct 2016 02:15:00 GMT",
    "Wed, 31 Dec 1969 12:00:01 GMT",
    "Wed, 01 May 0999 23:59:59 GMT",
    "Tues, 15 Nov 2016 20:12:31 GMT",
    "Tue, 15 Sept 2016 20:12:31 GMT",
    "Tue,15 Nov 2016 20:12:31 GMT",
    " Tue, 15 Nov 2016 20:12:31 GMT",
    "Tue, 15 Nov 16 20:12:31 GMT",
    "Tue, 15 Nov 2016 20:12:31 GMT\n",
    "Tue, 15 Nov 2016 20:12:31",
    *(
        f"Tuesday, {date} GMT"
        for date in ("05-Jul-69 20:12:31", "05-Jul-70 00:00:00", "30-Feb-16 20:12:31")
    ),
    *(
        f"Tue {date} 2016"
        for date in (
            "Nov  5 20:12:31",
            "Nov 5 20:12:31",
            "Nov 15 24:00:00",
            "nov 15 20:12:31",
        )
    ),
    *(
        f"2016-{date}Z"
        for date in (
            "02-29T20:12:31",
            "11-15T20:12:60",
            "13-15T20:12:31",
            "11-15T20:60:31",
        )
    ),
    *("", None, "0", "1#2#3"),
]

CHARSET_PARAMETERS = [
    *"charset=utf8 charset='latin1' charset:a=b charset:cp1257 Charset=latin1 charset= charset".split(),
    *'charset="UTF-16" charset=UTF-16LE charset=GB18030 charset=US-ASCII charset=latin-1 a=charset'.split(),
    *(
        "charset= utf-8",
        "charset=a; x-charset=koi8-r; charset",
        "char'set=windows-1257",
        "charset=utf-8\n",
    ),
    "charset=\N{KELVIN SIGN}oi8-u",
]

BODIES = [
    *(
        b"",
        None,
        b"\n",
        b" \n",
        b"\r",
        b"a\nb\r\nc\td\x0ce\x0b\x0bf \n",
        b"\na>\nb\n<c\n\xf0\x9f\x98\x80\nd\n",
    ),
    *(b"\xef\xbb\xbfa", b"\xff\xfea\x00", b"a\xffb\xed\xa0\x80c\xf0\x9f", b"\x00"),
    "a\xa0\xa0\N{LINE SEPARATOR}\x85".encode(),
    f"a{STAR_SEPARATOR}b::c|d".encode(),
    b"<META x CHARSET='Windows-1257'>\xf0<meta charset=koi8-r>",
    b"<meta a> charset=utf-8 <meta <meta b\ncharset=latin1 >\xf5",
    b"<meta charset=bogus><meta charset=utf-8>",
    b'<meta charset="\'utf-8">',
    b"<meta " + b"x" * 200_000 + b" charset=koi8-r>\xc1",
    b"<a HREF='HTTP://B.example:80/'> href=https://a.example href=http://href=http://c_d.example href=ftp://e",
    b"hr\nef=http://split.exam\nple href=\"'http://no.example href=http://",
]


def _captures():
    rows = [capture(uri) for uri in URIS] + [
        capture(uri, http_date=None) for uri in URIS
    ]
    rows += [capture("http://dates.example/", http_date=date) for date in DATES]
    rows += [capture("http://bodies.example/", body) for body in BODIES]
    for parameter in CHARSET_PARAMETERS:
        rows += [
            capture(body=body, content_type=f"text/html; {parameter}")
            for body in BODIES[6:14]
        ]
    rows += [
        capture(content_type=mime_type)
        for mime_type in (
            None,
            "",
            "TEXT/HTML",
            " Text/Plain ;was=text/html",
            "x/xhtml",
        )
    ]
    rows += [
        capture(read_error="lost"),
        capture(has_http=False),
        capture(http_status=None, warc_date=None),
    ]
    rows += [
        capture(http_date=None, warc_date=None),
        capture(warc_date=datetime(1969, 12, 31, 23, 59, 59, 5, UTC)),
    ]

    for day, text in enumerate("aabbbacc", 1):
        http_date = f"Mon, {day // 2 + 1} Aug 2016 10:00:00 GMT"
        rows.append(
            capture(
                "http://h.example/",
                text.encode(),
                http_date=http_date,
                warc_date=CAPTURED_AT - 10 * day * DAY,
            )
        )

    for minutes, delay_days in [(0, 0), (30, 0), (90, 0), (60, 20), (150, 0)]:
        captured_at = CAPTURED_AT + minutes * MINUTE
        rows.append(
            capture(
                "http://Visited.example/",
                warc_date=captured_at,
                loaded_at=captured_at + delay_days * DAY,
            )
        )
    rows.append(
        capture(
            "http://visited.example/",
            warc_date=CAPTURED_AT + 180 * MINUTE + MICROSECOND,
        )
    )
    rows += [
        capture(loaded_at=CAPTURED_AT + 72 * HOUR + offset)
        for offset in (0 * MICROSECOND, MICROSECOND)
    ]
    rows.append(capture(warc_date=CAPTURED_AT + 900 * DAY))
    rows.append(
        capture(warc_date=CAPTURED_AT + 17 * DAY, loaded_at=CAPTURED_AT + 19 * DAY)
    )

    redirects = {f"http://r.example/{hop}": f"/{hop + 1}#part" for hop in range(9)}
    redirects |= {
        "http://l1.example/": "http://L2.example/",
        "http://L2.example/": "http://l1.example/",
    }
    redirects |= {
        "http://in.example/": "http://l1.example/",
        "http://self.example/": "/",
        "http://bare.example": "/x",
    }
    redirects |= {
        "http://p.example/": "//q.example/",
        "http://e.example/": "",
        "urn:r": "/x",
        "http://n.example/": None,
    }
    rows += [
        capture(uri, http_status=301, http_location=target)
        for uri, target in redirects.items()
    ]
    rows += [
        capture("http://r.example/9", http_status=404),
        capture("http://r.example/3", warc_date=None),
    ]
    return rows + rows[::7]


def _raw_records():
    page = b"<p>a\nb</p>"
    gzipped = gzip.compress(b"<p>zipped</p>")
    blocks = [
        *(
            None,
            b"",
            b"\r\n\r\n",
            b"\nHTTP/1.1 200\n\n",
            b"HTTP/1.1 200 OK\r\nA: b\r\n",
            b"HTTP/1.1 200\n",
        ),
        b"ICY 200\n\n",
        b"HTTP/1.1 2000\n\n\r\nbody",
        b"HTTP/1.0 404\nCONTENT-TYPE:text/html\n\tcharset=latin1 \ncontent-type: x\nDate:\ndate: y\n\r\n\xf5\n\n",
        b"HTTP/1.1 200\r\n folded\r\nContent-Type : text/html\r\n: x\r\nno colon\r\n"
        b"\xc4-B: \xf0\r\r\n \r\n\r\n\r\n\r\n",
        b"HTTP/1.1 200\r\nX: \xf0\r\n\r\nContent-Type: text/html\r\n\r\n",
        make_http_block(page, "Cookie: " + "c" * 100_000, "Content-Length: 011"),
        *(
            make_http_block(page, f"Content-Length: {length}")
            for length in (10, 0, "+3", "9" * 18, "9" * 19, "1, 1")
        ),
        make_http_block(page, "Content-Length: 5", status=304),
        make_http_block(
            page, "Content-Length: 5", "Transfer-Encoding:", content_type="image/png"
        ),
    ]
    chunked = [
        b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\nrest",
        b"3\r\nabc\r\n0",
        b"3\r\nabcd\r\n0\r\n",
        b"0\r\n",
        b"",
    ]
    chunked += [
        b" 3\r\nabc\r\n0\r\n",
        b"f" * 40 + b"\r\nabc",
        b"%x\r\n%b\r\n00\r\n" % (len(gzipped), gzipped),
    ]
    for body in [*chunked, gzipped, gzipped * 2, gzipped[:-1], gzipped + b"more"]:
        for transfer_encoding, content_encoding in [
            ("Chunked", "identity"),
            ("chunked", "GZIP"),
            ("", "gzip"),
            ("identity", "br"),
        ]:
            blocks.append(
                make_http_block(
                    body,
                    f"Transfer-Encoding: {transfer_encoding}",
                    f"Content-Encoding: {content_encoding}",
                )
            )
    rows = [make_raw_record(block) for block in blocks]
    for mime_type in (None, REQUEST_CONTENT_TYPE, "Application/HTTP ;msgtype=response"):
        rows.append(make_raw_record(make_http_block(), record_content_type=mime_type))
    rows.append(make_raw_record(make_http_block(), read_error="lost"))
    rows.append(
        make_raw_record(make_http_block(page, "Content-Length: 1"), target_uri=None)
    )

    for block in (b"", b"abc"):
        for algorithm in ("sha1", "sha256"):
            digest = hashlib.new(algorithm, block).digest()
            encoded = base64.b32encode(digest).decode()
            values = (
                digest.hex().upper(),
                encoded,
                encoded.lower().rstrip("=") + "=",
                f" {encoded}",
                encoded[:-5],
                "",
            )
            rows += [
                make_raw_record(block, block_digest=f"{algorithm.upper()}:{value}")
                for value in values
            ]
    rows += [
        make_raw_record(b"", block_digest=value)
        for value in ("", "sha1", "md5:00", " sha1:00", ":")
    ]

    rows += [
        make_raw_record(make_http_block(text), record_id="<twice>")
        for text in (b"first", b"second")
    ]
    rows += [
        make_raw_record(make_http_block(content_type="x"), record_id="<image>"),
        make_raw_record(make_http_block(), record_id=None),
    ]
    for original_id in ("<twice>", "<twice>", "<image>", "<TWICE>", None):
        rows.append(
            make_raw_record(
                make_http_block(b""), warc_type="revisit", refers_to=original_id
            )
        )

    request_fields = {
        "warc_type": "request",
        "record_content_type": REQUEST_CONTENT_TYPE,
    }
    for latency in (
        600 * SECOND,
        600 * SECOND + MICROSECOND,
        -600 * SECOND,
        MICROSECOND,
        -MICROSECOND,
    ):
        timestamps = {
            "warc_date": CAPTURED_AT - latency,
            "loaded_at": CAPTURED_AT + (30 if latency < MICROSECOND else -30) * DAY,
        }
        rows.append(
            make_raw_record(
                b"GET / HTTP/1.1\r\n\r\n",
                concurrent_to="<twice>",
                **timestamps,
                **request_fields,
            )
        )
    midnight = datetime(2016, 9, 3, tzinfo=UTC)
    rows += [
        make_raw_record(
            b"POST /a HTTP/1.1\nContent-Type: text/html\n\nform",
            concurrent_to=None,
            **request_fields,
        ),
        make_raw_record(
            b"GET /a b HTTP/1.1\n\n",
            concurrent_to="<twice>",
            warc_date=None,
            **request_fields,
        ),
        make_raw_record(
            None,
            concurrent_to="<late>",
            warc_date=midnight - SECOND,
            loaded_at=CAPTURED_AT - 30 * DAY,
            **request_fields,
        ),
        make_raw_record(
            None,
            warc_type="revisit",
            record_id="<late>",
            warc_date=midnight,
            loaded_at=CAPTURED_AT + 30 * DAY,
        ),
    ]

    metadata = [
        ("s1", b""),
        ("s2", b"Via: s1\n via: s1"),
        ("a", b"x: y\r\nvia: s2\r\nvia: b"),
    ]
    metadata += [("a", b"via: s1"), ("s1", b"via: a")]
    metadata += [
        ("b", b"via: a\n"),
        ("c", b"via: d"),
        ("d", b"via: c"),
        ("e", b"via: "),
        ("f", b"via: b\r"),
        ("g", None),
    ]
    metadata += [
        ("\N{REPLACEMENT CHARACTER}", b"via: b"),
        ("h", b"via: \xff"),
        (None, b"via: a"),
        ("i", b"via: i"),
    ]
    rows += [
        make_raw_record(block, warc_type="metadata", target_uri=uri)
        for uri, block in metadata
    ]
    return rows + rows[::7]


def _files():
    one, two, three = (make_page_record(name) for name in ("one", "two", "three"))
    nested_record = make_warc_record(
        make_http_block(b"<pre>\r\n\r\n" + two + b"</pre>")
    )
    bad_checksum = bytearray(gzip_members(one, two))
    bad_checksum[-6] ^= 1
    contents = {
        "plain.warc": one
        + make_image_record()
        + nested_record
        + one
        + make_warc_record(make_http_block(b"")),
        "a/b/c/members.warc": gzip_members(one, b"", two + three[:30], three[30:]),
        "a/whole.warc.gz": gzip_members(one + two),
        "a/not zipped 100%25 +.GZ": three,
        "a/[odd]{name},*?.warc": two,
        "k=v/12:30 #\\'%zz\n.warc": three,
        "_hidden/.name.warc": one,
        "a/_name.warc.gz": gzip_members(two),
        "d/.b.crc": two,
        "a/empty.gz": b"",
        "a/empty-member.gz": gzip_members(b""),
        "a/images.warc": make_image_record(),
        "a/upload.warc._COPYING_": one,
        "xCOPYINGy/folder.warc": two,
        "a/copying.warc": one.replace(b"WARC/1.0", b"WARC/1.1").replace(
            b"Content-Length: ", b"CONTENT-LENGTH:  0"
        ),
        "a/twice-named.warc": one.replace(
            b"\r\n", b"\r\nwarc-type:\r\nwarc-target-uri: http://\xc3\xb5\xff/ \r\n", 1
        ),
        "d/text.log": b"no archive",
        "d/magic.gz": b"\x1f\x8b",
        "d/cut.warc": one + two[:-1],
        "d/stray.warc": one + b"\r\n" + two,
        "d/length.warc": one + make_page_record("x", length=3) + two,
        "d/endless.warc": one + make_page_record("x", length=10**17) + two,
        "d/no-length.warc": make_page_record("x", length="n/a") + two,
        "d/no-colon.warc": one + two.replace(b"WARC-Type:", b"junk\r\nWARC-Type:"),
        "d/no-trailer.warc.gz": gzip_members(one, two)[:-4],
        "d/checksum.warc.gz": bytes(bad_checksum) + gzip_members(three),
        "d/stray.warc.gz": gzip_members(one) + b"\x00" + gzip_members(two),
    }
    rows = []
    for index, (path, content) in enumerate(contents.items()):
        timestamps = {
            "modified_at": START + index * HOUR,
            "arrived_at": START + index // 2 * 2 * HOUR,
        }
        rows.append({"file_path": path, "file_bytes": content, **timestamps})
    offsets = [
        (-MICROSECOND, SECOND),
        (0 * MICROSECOND, 600 * SECOND),
        (0 * MICROSECOND, 600 * SECOND + MICROSECOND),
    ]
    offsets += [(400 * DAY, DAY), (MICROSECOND, 0 * MICROSECOND)]
    for index, (modified_offset, arrival_offset) in enumerate(offsets):
        timestamps = {
            "modified_at": START + modified_offset,
            "arrived_at": START + arrival_offset,
        }
        rows.append(
            {
                "file_path": f"t/{index}.warc",
                "file_bytes": make_page_record(f"t{index}") + one,
                **timestamps,
            }
        )
    return rows


def _kept_files():
    one = make_page_record("one")
    two = make_page_record("two")
    packers = {"plain": b"".join, "members": lambda records: gzip_members(*records)}
    packers["whole"] = lambda records: gzip_members(b"".join(records))
    changes = {
        "swapped": [two, one],
        "shortened": [one],
        "emptied": [],
        "altered": [one, two[:-5] + b"x" + two[-4:]],
    }
    rows = []
    for name, pack in packers.items():
        scenarios = {"kept": None, "removed": None} | {
            scenario: pack(records) for scenario, records in changes.items()
        }
        for scenario, content in scenarios.items():
            state = {"removed": scenario == "removed", "rewritten_bytes": content}
            rows.append(
                {
                    "file_path": f"{name}/{scenario}",
                    "file_bytes": pack([one, two]),
                    **state,
                }
            )
    return rows


def _linking_captures():
    links = """g:h g ./g g/ /g //G.example ?y g?y#s #s ;x . ./ .. ../ ../g ../../.. ../../../g /./g /../g g. .g ..g
        ./../g ./g/. g/../h g;x=1/../y g?y/../x http:g HTTP://H.example:80 a?b&amp;c ftp://f.example/ //h:x/ a//../b
        http:../a/..//rootless.example/ /gone /moved /flaky ä?null"""
    body = (
        "".join(f'<a href="{link}">' for link in [*links.split(), "", "a b"])
        + """<A HREF='/it"s'><a href="/open>"""
    )
    rows = [
        capture(base, body.encode())
        for base in ("http://a/b/c/d;p?q", "http://A", "http://a/", "urn:x:y")
    ]
    responses = [
        ("gone", 500, None),
        ("gone", 404, CAPTURED_AT),
        ("gone", 410, CAPTURED_AT),
        ("gone", None, CAPTURED_AT + DAY),
    ]
    responses += [
        ("moved", 399, None),
        ("flaky", 200, CAPTURED_AT),
        ("flaky", 503, CAPTURED_AT + DAY),
    ]
    return rows + [
        capture(f"http://A:81/{path}#x", http_status=status, warc_date=captured_at)
        for path, status, captured_at in responses
    ]


def _lines():
    addresses = "http::a.example::/::null http::A.example::::q http::::/:: HTTP::a::/::q urn:x".split()
    addresses += "http::[::1]::/x::null http::[::1]x::/::q http::[a::/::q".split()
    addresses += "http::a::/x::y::z http::a::/x:::q http::a:::/::q http::a::/".split()
    addresses += [
        f"http::{host}::/::null"
        for host in ("VARUVELO.example", "a.varuvelo.example", "avaruvelo.example")
    ]
    timestamps = "20161215081231 20161231121231 20161229011231 20161315081231 20161215131231 20161215081260".split()
    timestamps += "19691215081231 19700001120000 20991215081231 20161200081231 2016121508123 201612150812311".split()
    texts = [
        f"{key}\t<p>😀</p>"
        for key in addresses + [f"{address}::{timestamps[0]}" for address in addresses]
    ]
    texts += [
        f"{key}::{timestamp}{STAR_SEPARATOR}<p>"
        for timestamp in timestamps
        for key in ("urn:x", "")
    ]
    texts += [
        None,
        "",
        "torn",
        "\thtml",
        f"{STAR_SEPARATOR}html",
        "k\t",
        f"k{STAR_SEPARATOR}",
        f"k{STAR_SEPARATOR}a\tb\tc",
        f"k{STAR_SEPARATOR}*_{STAR_SEPARATOR}",
    ]
    texts += [
        "k\ta\nk\tb",
        "k\ta\r",
        ' k \t "quoted" \x0c\x85\N{LINE SEPARATOR}',
        "\N{BYTE ORDER MARK}k\tmarked",
    ]
    folders = [
        "out_1479240751000",
        "out_1479240750999",
        "out_1456747199000",
        "out_147924075100",
        "other folder/x",
        "",
    ]
    rows = [
        {"out_folder": folder, "line_text": text}
        for folder in folders[:2]
        for text in texts
    ]
    rows += [
        {"out_folder": folders[index % 6], "line_text": text}
        for index, text in enumerate(texts)
    ]
    return rows + [
        {"out_folder": "undated", "line_text": "\N{BYTE ORDER MARK}only\there"}
    ]


def _store():
    base_time = datetime(2016, 11, 15, 20, 12, 31, tzinfo=UTC)
    pages = {
        "urn:x:5": (base_time, "<p>x</p>"),
        "dns:a.example": (base_time - MICROSECOND, "older"),
        "ftp::f.example::::null": (None, ""),
        "http::bodies.example::/::null": (base_time + MICROSECOND, "newer"),
        "http::www.Varuvelo.example::/::20161215081231": (None, "withdrawn"),
        "http::a.example::/varuvelo.example::null": (None, "varuvelo.example"),
        "http::BODIES.example::/::null": (None, "😀"),
    }
    return [
        {
            "address": address,
            "fetched_at": fetched_at,
            "charset_name": "latin1",
            "html": html,
        }
        for address, (fetched_at, html) in pages.items()
    ]


def write_edge_case_crawl(folder):
    texts = ["a\nb", None, "", ' "x"\t\r\n']
    pages = [
        {"page_id": index, "url": uri, "html": texts[index % 4]}
        for index, uri in enumerate(URIS * 2)
    ]
    return write_dataset(
        folder,
        http_records=_captures() + _linking_captures(),
        warc_records=_raw_records(),
        warc_files=_files(),
        kept_archives=_kept_files(),
        page_lines=_lines(),
        page_store=_store(),
        pages=pages,
    )
