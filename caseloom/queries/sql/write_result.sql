WITH typed AS ($_batches)
$_report
