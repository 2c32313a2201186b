"""Two-stage detection with pluggable models, and annotated frames."""

import struct
import zlib

import numpy as np
import pytest

import brute


def png_gray(pixels: np.ndarray) -> bytes:
    """Encode an 8-bit gray image as PNG (no filtering)."""
    h, w = pixels.shape
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_two_stage_with_stand_in_models(spark):
    from framesift.operators import two_stage
    # Made-up frames: a dark frame, one with a white plate, one too wide for the aspect filter.
    dark = np.full((90, 160), 30, np.uint8)
    plate = dark.copy()
    plate[40:52, 60:100] = 255
    wide = np.full((30, 160), 30, np.uint8)
    wide[10:20, 10:40] = 255
    frames = spark.createDataFrame([(1, png_gray(dark)), (2, png_gray(plate)), (3, png_gray(wide)), (4, b"junk")],
                                   "image_id long, payload binary")
    got = {r.image_id: r for r in two_stage.detect_two_stage(
        frames, two_stage.WholeFrameVehicleModel(), two_stage.BrightCellPlateModel()).collect()}
    assert [got[i]["count"] for i in (1, 2, 3, 4)] == [0, 1, 0, None]
    assert got[2].plate_det_id == 0 and got[3].n_regions == 0


@pytest.mark.parametrize("preset,expected", [("ssd", 2), ("yolo", 1)])
def test_single_stage_presets(spark, preset, expected):
    from framesift.operators import two_stage

    class _TwoBoxModel:
        """A made-up single-stage model: two overlapping boxes and one weak box per frame."""

        def __init__(self, preset):
            self.preset = preset

        def load(self):
            preset = self.preset

            def run(tensor):
                if preset == "ssd":
                    return np.array([[0, 1, 0.9, 0.1, 0.1, 0.4, 0.3], [0, 2, 0.3, 0.5, 0.5, 0.9, 0.7],
                                     [0, 1, 0.2, 0.0, 0.0, 1.0, 1.0]], np.float32)
                return np.array([[0.3, 0.3, 0.2, 0.1, 0, 0.9], [0.31, 0.3, 0.2, 0.1, 0, 0.8],
                                 [0.7, 0.7, 0.2, 0.1, 0, 0.4]], np.float32)
            return run

    # Made-up frames: one decodable, one not.
    frames = spark.createDataFrame([(1, png_gray(np.full((90, 160), 30, np.uint8))), (2, b"junk")],
                                   "image_id long, payload binary")
    got = {r.image_id: r for r in two_stage.detect_single_stage(frames, _TwoBoxModel(preset), preset).collect()}
    assert got[1].n_plates == expected and got[1].has_plate
    assert got[1].readable and (got[1].width, got[1].height) == (160, 90)
    assert tuple(got[2]) == (2, False, None, None, None, None)


def test_read_images_keeps_bad_files_and_skips_others(spark, tmp_path):
    from framesift.sources.images import read_images
    folder = tmp_path / "imgs"
    folder.mkdir()
    (folder / "a.png").write_bytes(png_gray(np.full((9, 16), 200, np.uint8)))
    (folder / "B.PNG").write_bytes(png_gray(np.full((4, 5), 7, np.uint8)))
    (folder / "broken.jpg").write_bytes(b"not an image")  # made up for the test: a damaged file
    (folder / "notes.txt").write_text("skip me")
    sub = folder / "nested"
    sub.mkdir()
    (sub / "c.png").write_bytes(png_gray(np.full((3, 3), 1, np.uint8)))
    rows = {r.origin.rsplit("/", 1)[-1]: r for r in read_images(spark, str(folder)).collect()}
    assert set(rows) == {"a.png", "B.PNG", "broken.jpg"}
    assert (rows["a.png"].height, rows["a.png"].width) == (9, 16) and rows["broken.jpg"].height == -1
    assert set(r.origin.rsplit("/", 1)[-1] for r in read_images(spark, str(folder), drop_invalid=True).collect()) == {
        "a.png", "B.PNG"}
