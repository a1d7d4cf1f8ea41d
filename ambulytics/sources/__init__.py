"""Feed readers, landing writers and table sinks."""
