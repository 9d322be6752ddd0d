"""Structured Streaming: generic jobs (``jobs``), the trailing-window state
function (``trailing_state``) and the jobs wired end to end (``video_jobs``)."""
