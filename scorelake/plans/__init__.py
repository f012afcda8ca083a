"""Job plans: compositions of operators over a folder of landed tables, one function per job."""
