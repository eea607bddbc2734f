"""What any job needs from its cluster: a session, threads, files and scratch space."""
