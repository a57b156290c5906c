"""Log sources and sinks (tables, files, uploads and topics) and their codecs."""
