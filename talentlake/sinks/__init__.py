"""Writers: dated interchange snapshots, table replace and append loads."""
