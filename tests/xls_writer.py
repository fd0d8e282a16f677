"""Serialize rows of strings to an Excel 97-2003 (.xls) workbook of any size."""

import re
from struct import pack

SECTOR_SIZE = 4096
END = 0xFFFFFFFE
FREE = 0xFFFFFFFF
TABLE = 0xFFFFFFFD
INTEGER_PATTERN = re.compile("[1-9][0-9]{0,11}")


def _pack_record(record_type: int, payload: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(payload)) + payload


def _pack_shared_strings(strings: list[str]) -> bytes:
    records = [_pack_record(0x00FC, pack("<II", len(strings), len(strings)))]
    for text in strings:
        encoded = text.encode("utf-16-le")
        length_prefix = pack("<H", len(encoded) // 2)
        for start in range(0, len(encoded), 8000):
            records.append(
                _pack_record(
                    0x003C, length_prefix + b"\x01" + encoded[start : start + 8000]
                )
            )
            length_prefix = b""
    return b"".join(records)


def _pack_directory_entry(
    name: str, entry_type: int, child_id: int, start_sector: int, size: int
) -> bytes:
    encoded = (name + "\0").encode("utf-16-le")
    return pack(
        "<64sHBBIII36xIQ",
        encoded,
        len(encoded),
        entry_type,
        1,
        FREE,
        FREE,
        child_id,
        start_sector,
        size,
    )


def _build_compound_file(stream: bytes) -> bytes:
    n_data_sectors = -(-len(stream) // SECTOR_SIZE)
    n_fat_sectors = (n_data_sectors + 1) // (SECTOR_SIZE // 4 - 1) + 1
    fat = [*range(1, n_data_sectors), END, END, *[TABLE] * n_fat_sectors]
    fat_sectors = range(n_data_sectors + 1, n_data_sectors + 1 + n_fat_sectors)
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack(
        "<16x5H6x9I",
        0x3E,
        4,
        0xFFFE,
        12,
        6,
        1,
        n_fat_sectors,
        n_data_sectors,
        0,
        4096,
        END,
        0,
        END,
        0,
    )
    header += pack("<109I", *fat_sectors, *[FREE] * (109 - n_fat_sectors))
    directory = _pack_directory_entry("Root Entry", 5, 1, END, 0)
    directory += _pack_directory_entry(
        "Workbook", 2, FREE, 0, n_data_sectors * SECTOR_SIZE
    )
    return (
        header.ljust(SECTOR_SIZE, b"\0")
        + stream.ljust(n_data_sectors * SECTOR_SIZE, b"\0")
        + directory.ljust(SECTOR_SIZE, b"\0")
        + pack(f"<{len(fat)}I", *fat).ljust(n_fat_sectors * SECTOR_SIZE, b"\xff")
    )


def build_xls_file(rows: list[tuple[int, list[str | None]]]) -> bytes:
    """Build a workbook from (row number, cell values) pairs, storing positive integers as numeric cells."""
    shared_strings, cells = {}, []
    for row, cell_values in sorted(rows, key=lambda pair: pair[0]):
        for column, text in enumerate(cell_values):
            if text and INTEGER_PATTERN.fullmatch(text):
                cells.append(
                    _pack_record(0x0203, pack("<HHHd", row, column, 0, float(text)))
                )
            elif text:
                index = shared_strings.setdefault(text, len(shared_strings))
                cells.append(_pack_record(0x00FD, pack("<HHHI", row, column, 0, index)))

    def pack_workbook_globals(sheet_offset: int) -> bytes:
        return (
            _pack_record(0x0809, pack("<HH12x", 0x0600, 0x0005))
            + _pack_record(
                0x0085, pack("<IBBBB6s", sheet_offset, 0, 0, 6, 0, b"Orders")
            )
            + _pack_shared_strings(list(shared_strings))
            + _pack_record(0x000A)
        )

    sheet = (
        _pack_record(0x0809, pack("<HH12x", 0x0600, 0x0010))
        + b"".join(cells)
        + _pack_record(0x000A)
    )
    return _build_compound_file(
        pack_workbook_globals(len(pack_workbook_globals(0))) + sheet
    )
