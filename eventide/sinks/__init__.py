"""Writers: console, files, broker topics, databases, routes, and a quality gate."""
