"""framesift: licence-plate frame search and detection analytics on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions that chain
with ``DataFrame.transform``:

* ``sources``   – readers and writers for bag files, recorded uploads, marker
  folders, label and shape files, frame lists.
* ``functions`` – reusable column expressions (hashes, box geometry) and the
  small per-row helpers that run inside Arrow batches (PNG decoding, bag
  record parsing).
* ``operators`` – frame timeline, verdict cache, verdict resolution and gap
  bridging, box filters, spatial joins, ranking and suppression, plate-network
  decoding, image and training-data operators.
* ``plans``     – whole jobs built from the operators, such as the plate-frame
  search over archived videos or over completed uploads.
* ``streaming`` – Structured Streaming ingest of bag files and per-upload
  plate detection.
"""

__version__ = "0.1.0"
