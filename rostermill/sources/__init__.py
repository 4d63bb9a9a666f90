"""Input sources: URL manifests, tables of file payloads and directories of files."""
