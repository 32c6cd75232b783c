"""Writers: reports, tables, topic messages and alert delivery."""
