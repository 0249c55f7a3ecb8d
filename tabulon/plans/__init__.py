"""Reports as DataFrame-to-DataFrame functions, one module per business area."""
